"""CLI entry point for ``python -m patronlens`` and ``spark-submit``."""

from patronlens.cli import main

if __name__ == "__main__":
    main()
