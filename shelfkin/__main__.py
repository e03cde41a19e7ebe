"""CLI entry point for `python -m shelfkin` and `spark-submit`."""

from shelfkin.cli import main

if __name__ == "__main__":
    main()
