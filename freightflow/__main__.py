"""Entry point for ``python -m freightflow`` and ``spark-submit``."""

import sys

from freightflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
