"""Entry point for ``python -m chattertape.llm`` and for spark-submit."""

from chattertape.llm.cli import main

if __name__ == "__main__":
    main()
