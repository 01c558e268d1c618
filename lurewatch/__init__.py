"""Phishing-URL analytics on Apache Spark.

``functions``  column expressions: URLs, labels, CSV cells, feedback
``sources``    reading and writing tables and CSV files
``operators``  DataFrame transformations: cleaning, statistics, drift, metrics
``models``     classifier training, persistence and inference
``explain``    Shapley values, feature importances and risk decomposition
``plans``      batch jobs over a directory of tables
``streaming``  streaming jobs that process files as they arrive in a directory
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need numpy and Arrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
