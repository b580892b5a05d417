"""CLI entry point for `python -m docketry`."""

from docketry.cli import main

main()
