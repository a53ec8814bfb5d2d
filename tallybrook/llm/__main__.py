"""Corpus CLI entry point for ``python -m tallybrook.llm`` and ``spark-submit``."""

from tallybrook.llm.cli import main

if __name__ == "__main__":
    main()
