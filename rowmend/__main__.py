"""CLI entry point for ``python -m rowmend`` and ``spark-submit``."""

from rowmend.cli import main

raise SystemExit(main())
