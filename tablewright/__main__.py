"""CLI entry point for ``python -m tablewright`` and ``spark-submit``."""

import sys

from tablewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
