"""CLI entry point for `python -m roadmart` and spark-submit."""

import sys

from roadmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
