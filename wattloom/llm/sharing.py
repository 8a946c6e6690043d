"""Broadcast support for objects whose classes are not importable on the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` using cloudpickle, which can serialize its class definition too.

    Spark's built-in broadcast pickles classes by reference, sending only their names.
    """
    return spark.sparkContext.broadcast(_PickleByValue(value))
