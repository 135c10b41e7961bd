"""Spark jobs to upload, list, audit and download files in a governed file store."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so that this package does not have
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
