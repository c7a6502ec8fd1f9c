"""Score form-based prediction leagues on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
