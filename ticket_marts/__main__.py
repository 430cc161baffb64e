"""CLI entry point for `python -m ticket_marts` and `spark-submit`."""

import sys

from ticket_marts.cli import main

if __name__ == "__main__":
    sys.exit(main())
