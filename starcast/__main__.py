"""CLI entry point. Run as ``python -m starcast``, or pass this file to ``spark-submit``."""

from starcast.cli import main

if __name__ == "__main__":
    main()
