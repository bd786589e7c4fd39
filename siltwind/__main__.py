"""Entry point for ``python -m siltwind``."""

from siltwind.cli import main

main()
