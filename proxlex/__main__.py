"""Run the command-line front end: ``python -m proxlex --help``."""

import sys

from proxlex.cli import main

sys.exit(main())
