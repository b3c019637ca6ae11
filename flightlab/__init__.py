"""Flight-delay analytics on PySpark: load, profile, explore, model and update incrementally."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run on executors are serialized with their tasks.
# Executors then need NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
