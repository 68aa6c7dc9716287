"""Entry point for ``python -m rimewatch`` and ``spark-submit``."""

import sys

from rimewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
