"""Customer-retention analytics on Spark: feature engineering, preprocessing, churn models and evaluation."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
