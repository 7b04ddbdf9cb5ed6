"""Kernels for operations that Spark SQL cannot express: linear solves, time series recursions, XLSX decompression.

Spark handles grouping, sorting and aggregation, and passes each task a batch of moment rows or
short series. The first axis of every array in this package is the batch dimension.
"""

import sys

from pyspark import cloudpickle

# Serialize the kernels with each task, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
