"""Readers for external sources: zip archives, staged CSV files and event tables."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
