"""CLI entry point for ``python -m riskweave`` and ``spark-submit``."""

from riskweave.cli import main

if __name__ == "__main__":
    main()
