"""CLI entry point for ``python -m loanbook`` and ``spark-submit``."""

import sys

from loanbook.cli import main

sys.exit(main())
