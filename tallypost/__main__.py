"""Entry point for ``python -m tallypost`` and spark-submit."""

import sys

from tallypost.cli import main

sys.exit(main())
