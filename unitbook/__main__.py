"""CLI entry point. Run with ``python -m unitbook`` or pass this file to ``spark-submit``."""

import sys

from unitbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
