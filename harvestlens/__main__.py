"""Entry point for ``python -m harvestlens`` and ``spark-submit``."""

from harvestlens.cli import main

if __name__ == "__main__":
    main()
