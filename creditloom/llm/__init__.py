"""Text corpus preparation for language model training: archiving, filtering, deduplication and encoding."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
