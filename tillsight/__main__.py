"""CLI entry point for ``python -m tillsight``."""

import sys

from tillsight.cli import main

if __name__ == "__main__":
    sys.exit(main())
