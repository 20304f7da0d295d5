"""Kindred: set similarity search on Spark, e.g. for finding playlists with the same tracks."""

import sys

from pyspark import cloudpickle

# Pickle by value so that helpers running in Python workers are serialized with their tasks and
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
