"""Entry point for ``python -m tieweave`` and for ``spark-submit``."""

import sys

from tieweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
