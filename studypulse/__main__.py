"""CLI entry point. Run with ``python -m studypulse``, or pass this file to ``spark-submit``."""

import sys

from studypulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
