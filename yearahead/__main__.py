"""Entry point for ``python -m yearahead``."""

from yearahead.cli import main

if __name__ == "__main__":
    main()
