import sys

from reelbook.cli import main

sys.exit(main())
