"""CLI entry point for `python -m meterlake` and `spark-submit`."""

from meterlake.cli import main

raise SystemExit(main())
