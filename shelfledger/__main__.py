"""CLI entry point for ``python -m shelfledger`` and ``spark-submit``."""

from shelfledger.cli import main

if __name__ == "__main__":
    main()
