"""Run a job with ``python -m quayside`` or ``spark-submit``."""

import sys

from quayside.cli import main

if __name__ == "__main__":
    sys.exit(main())
