import sys

from pawledger.cli import main

sys.exit(main())
