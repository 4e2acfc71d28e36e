"""CLI entry point for ``python -m quorumscope`` and ``spark-submit``."""

from quorumscope.cli import main

if __name__ == "__main__":
    main()
