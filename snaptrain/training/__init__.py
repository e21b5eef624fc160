"""Trainers that fit a model per group on a version of the data, for groups of any size."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
