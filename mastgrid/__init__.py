"""Mobile connectivity analytics on Apache Spark: cell towers, speed tiles and map layers."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few helpers that run in Python workers are serialized with the task, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
