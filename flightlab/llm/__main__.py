"""Entry point for ``python -m flightlab.llm`` and ``spark-submit``."""

from flightlab.llm.cli import main

if __name__ == "__main__":
    main()
