"""CLI entry point for ``python -m dockpulse`` and spark-submit."""

from dockpulse.cli import main

if __name__ == "__main__":
    main()
