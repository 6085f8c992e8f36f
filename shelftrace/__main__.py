"""CLI entry point. Run with ``python -m shelftrace``, or pass this file to ``spark-submit``."""

import sys

from shelftrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
