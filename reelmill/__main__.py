"""Entry point for ``python -m reelmill`` and ``spark-submit``."""

import sys

from reelmill.cli import main

sys.exit(main())
