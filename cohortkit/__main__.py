"""Entry point for ``python -m cohortkit`` and ``spark-submit``."""

import sys

from cohortkit.cli import main

if __name__ == "__main__":
    sys.exit(main())
