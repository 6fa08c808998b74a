"""Entry point for `python -m visitloom` and spark-submit."""

import sys

from visitloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
