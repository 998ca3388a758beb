"""Entry point for ``python -m tieweave.llm`` and for ``spark-submit``."""

import sys

from tieweave.cli import main
from tieweave.llm.jobs import COMMANDS

if __name__ == "__main__":
    sys.exit(main(jobs=COMMANDS))
