"""Entry point for ``python -m labourtide`` and for ``spark-submit``."""

import sys

from labourtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
