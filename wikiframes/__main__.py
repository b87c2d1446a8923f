import sys

from wikiframes.plans.cli import main

sys.exit(main(sys.argv[1:]))
