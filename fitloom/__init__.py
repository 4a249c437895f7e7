"""Statistical modelling on large tables with Spark.

Operators are functions that take and return DataFrames, and models are represented as tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy, pandas and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
