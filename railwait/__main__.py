"""Entry point for ``spark-submit`` and ``python -m railwait``."""

import sys

from railwait.cli import main

if __name__ == "__main__":
    sys.exit(main())
