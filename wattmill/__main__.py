"""Entry point for ``python -m wattmill`` and ``spark-submit``."""

from wattmill.cli import main

main()
