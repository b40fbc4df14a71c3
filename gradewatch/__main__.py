"""CLI entry point for ``python -m gradewatch`` and ``spark-submit``."""

import sys

from gradewatch.cli import main

sys.exit(main())
