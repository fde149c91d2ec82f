"""Entry point for ``python -m coppice`` and for ``spark-submit``."""

from coppice.cli import main

if __name__ == "__main__":
    main()
