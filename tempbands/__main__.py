"""``python -m tempbands OUTPUT_PATH``: the batch band report job."""

import sys

from tempbands.plans.io import main

if __name__ == "__main__":
    sys.exit(main())
