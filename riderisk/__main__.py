"""CLI entry point for ``python -m riderisk`` and ``spark-submit``."""

from riderisk.cli import main

if __name__ == "__main__":
    main()
