"""CLI entry point for ``python -m metersift`` and ``spark-submit metersift/__main__.py``."""

from metersift.cli import main

main()
