"""Entry point for ``python -m cohortweave`` and ``spark-submit``."""

from cohortweave.cli import main

if __name__ == "__main__":
    main()
