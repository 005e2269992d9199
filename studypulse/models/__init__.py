"""Statistical models of scores, risk and behaviour, fitted on the cluster."""
