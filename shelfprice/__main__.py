"""CLI entry point for ``python -m shelfprice`` and ``spark-submit``."""

from shelfprice.cli import main

if __name__ == "__main__":
    main()
