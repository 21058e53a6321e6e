"""CLI entry point for ``python -m hazemill`` and ``spark-submit``."""

from hazemill.cli import main

main()
