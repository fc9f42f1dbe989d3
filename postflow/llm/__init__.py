"""Operators that prepare large text corpora for model training.

Deduplication, filtering, classification, mixing, packing and search over document tables. Nothing
else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions for Python workers travel with the job, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
