"""Entry point for running the CLI with ``python -m airtime`` or ``spark-submit``."""

from airtime.cli import main

if __name__ == "__main__":
    main()
