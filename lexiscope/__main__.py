import sys

from lexiscope.cli import main

sys.exit(main())
