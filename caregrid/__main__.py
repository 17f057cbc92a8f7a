"""Run with ``python -m caregrid``, or pass this file to ``spark-submit``."""

from caregrid.cli import main

if __name__ == "__main__":
    main()
