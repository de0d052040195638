"""CLI entry point for `python -m tapeyard`."""

from tapeyard.cli import main

if __name__ == "__main__":
    main()
