"""Entry point for ``python -m flightlab`` and ``spark-submit``."""

from flightlab.cli import main

if __name__ == "__main__":
    main()
