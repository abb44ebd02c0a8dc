"""Entry point for ``python -m stakewatch``."""

from stakewatch.cli import main

if __name__ == "__main__":
    main()
