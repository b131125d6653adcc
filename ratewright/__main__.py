import sys

from ratewright.cli import main

sys.exit(main())
