"""Run a job with ``python -m shelfcast`` or by passing this file to spark-submit."""

import sys

from shelfcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
