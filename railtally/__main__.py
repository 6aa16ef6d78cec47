import sys

from railtally.cli import main

sys.exit(main())
