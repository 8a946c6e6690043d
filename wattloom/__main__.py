"""Command-line entry point."""

import sys

from wattloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
