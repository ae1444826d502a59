"""Layered ingestion, maintenance and analytics for hourly option quotes on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
