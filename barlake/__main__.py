import sys

from barlake.cli import main

sys.exit(main())
