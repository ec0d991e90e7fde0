"""CLI entry point: `python -m commitlake --help`."""

import sys

from commitlake.cli import main

sys.exit(main())
