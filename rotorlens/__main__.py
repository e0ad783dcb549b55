import sys

from rotorlens.cli import main

sys.exit(main())
