"""CLI entry point: run ``python -m rosterlake`` or pass this file to ``spark-submit``."""

import sys

from rosterlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
