"""Entry point for ``python -m tickloom`` and ``spark-submit``."""

import sys

from tickloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
