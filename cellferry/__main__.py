"""CLI entry point for ``python -m cellferry`` and ``spark-submit``."""

import sys

from cellferry.cli import main

if __name__ == "__main__":
    sys.exit(main())
