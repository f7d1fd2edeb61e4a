"""Run a corpus query from the command line: ``python -m riskweave.llm --help``."""

from riskweave.cli import main
from riskweave.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
