import sys

from tracecost.cli import main

sys.exit(main())
