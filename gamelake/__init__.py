"""Spark pipelines that build bronze, silver and gold tables from many players' chess archives."""

import sys

from pyspark import cloudpickle

# Pickle the package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
