"""CLI entry point for ``python -m chatledger`` and ``spark-submit``."""

from chatledger.cli import main

if __name__ == "__main__":
    main()
