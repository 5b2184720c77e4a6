"""Entry point for ``python -m faultlake`` and for ``spark-submit``."""

import sys

from faultlake.cli import main

sys.exit(main())
