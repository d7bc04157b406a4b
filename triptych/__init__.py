"""Spark jobs for film catalogues, channel posts and image embeddings."""

import sys

from pyspark import cloudpickle

# Pickle the package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
