"""Entry point for ``python -m leaguetally``."""

from leaguetally.cli import main

if __name__ == "__main__":
    main()
