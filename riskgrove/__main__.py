"""Entry point for ``python -m riskgrove`` and for ``spark-submit``."""

import sys

from riskgrove.cli import main

sys.exit(main())
