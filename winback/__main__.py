"""CLI entry point for ``python -m winback`` and ``spark-submit``."""

import sys

from winback.cli import main

if __name__ == "__main__":
    sys.exit(main())
