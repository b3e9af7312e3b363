"""Entry point for ``python -m watchfloor`` and ``spark-submit``."""

from watchfloor.cli import main

if __name__ == "__main__":
    main()
