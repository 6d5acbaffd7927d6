"""Entry point for ``python -m spendmart``."""

import sys

from spendmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
