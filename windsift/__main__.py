"""CLI entry point for `python -m windsift` and `spark-submit windsift/__main__.py`."""

from windsift.cli import main

if __name__ == "__main__":
    main()
