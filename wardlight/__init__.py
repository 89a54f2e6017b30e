"""Audit-log and metric monitoring for data clusters, as Spark batch and streaming jobs."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python functions that run on executors are serialized with the task
# and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
