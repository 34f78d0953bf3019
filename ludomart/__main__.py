"""Entry point for ``python -m ludomart`` and ``spark-submit``."""

import sys

from ludomart.cli import main

if __name__ == "__main__":
    sys.exit(main())
