"""Entry point for ``python -m zonepulse``."""

import sys

from zonepulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
