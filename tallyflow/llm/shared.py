"""Broadcasting of bounded-size objects, such as a model or a vocabulary, to every task."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class PortableBroadcast:
    """A broadcast variable that uses cloudpickle to ship class definitions, as task closures do."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> Any:
        """The broadcast value, deserialized once per task."""
        if self._value is None:
            self._value = pickle.loads(self._pickled.value)
        return self._value
