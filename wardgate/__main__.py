"""Entry point for ``python -m wardgate`` and for spark-submit."""

from wardgate.cli import main

if __name__ == "__main__":
    main()
