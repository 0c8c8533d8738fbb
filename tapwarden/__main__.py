"""CLI entry point for ``python -m tapwarden`` and ``spark-submit``."""

from tapwarden.cli import main

if __name__ == "__main__":
    main()
