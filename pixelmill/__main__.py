"""CLI entry point for ``python -m pixelmill`` and ``spark-submit``."""

from pixelmill.cli import main

if __name__ == "__main__":
    main()
