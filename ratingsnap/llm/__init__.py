"""Text corpus preparation for LLM training: cleaning, deduplication, scanning, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
