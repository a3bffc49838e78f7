"""``python -m martlet``: see :mod:`martlet.cli`."""

import sys

from martlet.cli import main

sys.exit(main())
