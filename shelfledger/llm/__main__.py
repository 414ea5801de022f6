"""CLI entry point for ``python -m shelfledger.llm``."""

from shelfledger.llm.cli import main

if __name__ == "__main__":
    main()
