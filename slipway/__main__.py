"""CLI entry point for `python -m slipway` and spark-submit."""

import sys

from slipway.cli import main

sys.exit(main())
