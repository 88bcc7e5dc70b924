"""Rating analytics on Spark: ingestion, splits, exploration, modeling, evaluation and updates."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so this package doesn't need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
