"""CLI entry point: ``python -m mastgrid`` or ``spark-submit mastgrid/__main__.py``."""

from mastgrid.cli import main

main()
