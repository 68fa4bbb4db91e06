"""Entry point for `python -m medroster` and for spark-submit."""

import sys

from medroster.cli import main

if __name__ == "__main__":
    sys.exit(main())
