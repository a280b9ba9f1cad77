"""CLI entry point for the corpus jobs: `python -m tillbook.llm JOB DATA_DIR`."""

import sys

from tillbook.cli import main
from tillbook.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
