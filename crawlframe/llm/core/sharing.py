"""Broadcast models to executors that do not have this package installed."""

from __future__ import annotations

import pickle
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that is serialised with cloudpickle and unpickles as the wrapped value.

    Spark's default broadcast pickling would send only a reference to the value's class.
    """

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        # Use out-of-band buffers to avoid holding two copies of large arrays in memory.
        buffers = []
        data = cloudpickle.dumps(self.value, protocol=5, buffer_callback=buffers.append)
        return partial(pickle.loads, buffers=buffers), (data,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
