"""Entry point for ``python -m keyweave`` and ``spark-submit``."""

import sys

from keyweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
