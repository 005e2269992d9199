"""Data quality audits that explain missing, duplicated and wrongly included report rows."""
