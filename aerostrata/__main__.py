"""Entry point for ``python -m aerostrata``."""

import sys

from aerostrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
