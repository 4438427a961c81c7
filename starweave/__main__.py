"""Entry point for ``python -m starweave`` and ``spark-submit``."""

from starweave.cli import main

if __name__ == "__main__":
    main()
