"""CLI entry point for ``python -m jobsift``."""

from jobsift.cli import main

if __name__ == "__main__":
    main()
