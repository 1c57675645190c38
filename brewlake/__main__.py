"""Entry point for ``python -m brewlake`` and ``spark-submit``."""

import sys

from brewlake.cli import main

sys.exit(main())
