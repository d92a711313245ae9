"""Reconcile market data from two trading venues on Spark.

The *anchor* venue is the trusted reference. The *target* venue is compared against it, and target
prices are repaired where the deviation between the two is anomalous.
"""

import sys

from pyspark import cloudpickle

from twintape.settings import ANCHOR, TARGET, Rules

__all__ = ["ANCHOR", "TARGET", "Rules"]

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
