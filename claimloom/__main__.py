"""CLI entry point for ``python -m claimloom`` and ``spark-submit``."""

from claimloom.cli import main

if __name__ == "__main__":
    main()
