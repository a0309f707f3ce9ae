"""Entry point for running jobs with ``python -m haulhouse`` or ``spark-submit``."""

from haulhouse.cli import main

if __name__ == "__main__":
    main()
