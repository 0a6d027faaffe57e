"""Entry point for `python -m lakelayers` and for `spark-submit`."""

import logging
import sys

from lakelayers.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakelayers").setLevel(logging.INFO)
    sys.exit(main())
