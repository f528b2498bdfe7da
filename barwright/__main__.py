"""Entry point for ``python -m barwright`` and ``spark-submit``."""

import sys

from barwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
