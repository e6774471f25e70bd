"""Entry point for running the package with ``python -m platewise`` or ``spark-submit``."""

from platewise.cli import main

if __name__ == "__main__":
    main()
