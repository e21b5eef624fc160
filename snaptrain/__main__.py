import sys

from snaptrain.cli import main

sys.exit(main())
