"""Entry point for ``python -m plumbline``; see ``plumbline.cli``."""

import sys

from plumbline.cli import main

if __name__ == "__main__":
    sys.exit(main())
