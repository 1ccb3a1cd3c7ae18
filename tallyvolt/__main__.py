import sys

from tallyvolt.cli import main

sys.exit(main())
