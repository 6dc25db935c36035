"""Entry point for `python -m tonelake` and `spark-submit`."""

import sys

from tonelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
