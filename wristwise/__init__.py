"""Wristwise: Spark jobs that ingest, clean, align, model and detect anomalies in wearable health readings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's Python functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
