"""Entry point for ``python -m civicmill`` and ``spark-submit``."""

import sys

from civicmill.cli import main

sys.exit(main())
