"""Entry point for ``python -m tillstream`` and for ``spark-submit``."""

import sys

from tillstream.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
