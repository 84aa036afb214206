"""Entry point for ``python -m ownergraph.llm`` and ``spark-submit ownergraph/llm/__main__.py``."""

from ownergraph.llm.cli import main

if __name__ == "__main__":
    main()
