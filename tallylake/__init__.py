"""Spark jobs for an online shop's event lake, order feeds and delivery logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side Python functions by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
