"""CLI entry point for ``python -m factmill`` and ``spark-submit``."""

from factmill.cli import main

if __name__ == "__main__":
    main()
