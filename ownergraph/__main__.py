"""Entry point for ``python -m ownergraph`` and ``spark-submit ownergraph/__main__.py``."""

import sys

from ownergraph.cli import main

if __name__ == "__main__":
    sys.exit(main())
