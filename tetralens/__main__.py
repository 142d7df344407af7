"""CLI entry point for ``python -m tetralens`` and ``spark-submit``."""

from tetralens.cli import main

if __name__ == "__main__":
    main()
