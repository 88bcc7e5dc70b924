"""Entry point for ``python -m halfstar.llm`` and for ``spark-submit``."""

from halfstar.llm.cli import main

if __name__ == "__main__":
    main()
