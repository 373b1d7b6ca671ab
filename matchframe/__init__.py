"""Calibrated draw predictions from football results, built on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and writers, ``model`` the draw model, ``plans`` the batch jobs and ``streaming`` their streaming
equivalents. ``queries`` runs each of them against a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
