import sys

from vendaval.cli import main

sys.exit(main())
