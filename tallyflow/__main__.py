"""CLI entry point for `python -m tallyflow` and spark-submit."""

import sys

from tallyflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
