"""Entry point for ``python -m cuadre`` and ``spark-submit``."""

import sys

from cuadre.cli import main

sys.exit(main())
