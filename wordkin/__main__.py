"""Entry point for ``python -m wordkin`` and ``spark-submit``."""

import sys

from wordkin.cli import main

if __name__ == "__main__":
    sys.exit(main())
