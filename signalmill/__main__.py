"""CLI entry point for ``python -m signalmill`` and ``spark-submit``."""

from signalmill.cli import main

if __name__ == "__main__":
    main()
