import sys

from postpulse.cli import main

sys.exit(main())
