"""CLI entry point for ``python -m booktally`` and ``spark-submit``."""

from booktally.cli import main

main()
