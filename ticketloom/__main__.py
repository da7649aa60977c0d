"""CLI entry point for `python -m ticketloom`."""

from ticketloom.cli import main

main()
