"""CLI entry point for ``python -m cellcast`` and ``spark-submit``."""

from cellcast.cli import main

if __name__ == "__main__":
    main()
