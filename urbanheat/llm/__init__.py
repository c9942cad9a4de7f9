"""Preparation of text corpora for training language models.

Filters, near-duplicate detection, search, sharding, mixing, scoring and
packing for web-scale document tables. Nothing else in the library imports
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent there whole, so only the driver needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
