"""CLI entry point for `python -m hourloom` and `spark-submit hourloom/__main__.py`."""

from hourloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
