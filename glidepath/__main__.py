"""CLI entry point for `python -m glidepath` and `spark-submit`."""

import sys

from glidepath.cli import main

if __name__ == "__main__":
    sys.exit(main())
