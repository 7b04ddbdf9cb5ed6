"""Prepare a text corpus for language-model training: filtering, deduplication, scoring, mixing and packing.

Each operator is a function from DataFrames to a DataFrame, or a small model or plan with such
functions as methods. ``jobs`` binds them to the corpus tables. The rest of the library does not
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
