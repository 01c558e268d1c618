"""Broadcast an object of bounded size to the executors, whether or not they have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Unpickles as the wrapped object. Uses cloudpickle to include class definitions, as Spark does for closures."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with its class definitions. A plain broadcast would require executors to import them."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
