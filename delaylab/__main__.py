"""Entry point for ``python -m delaylab`` and for ``spark-submit``."""

import sys

from delaylab.cli import main

if __name__ == "__main__":
    sys.exit(main())
