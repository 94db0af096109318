"""CLI entry point for `python -m geoenrich` and spark-submit."""

from geoenrich.cli import main

if __name__ == "__main__":
    main()
