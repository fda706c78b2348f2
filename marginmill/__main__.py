"""Entry point for ``python -m marginmill``; also the application file for ``spark-submit``."""

import sys

from marginmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
