"""CLI entry point for ``python -m creditproof`` and ``spark-submit creditproof/__main__.py``."""

from creditproof.cli import main

if __name__ == "__main__":
    main()
