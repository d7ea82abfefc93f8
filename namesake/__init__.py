"""Link the names in a specimen collection to researcher identities using Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, and ``learning`` trained models. ``plans`` and ``streaming`` combine them into batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
