"""Comparison of each car's windows with its last one, which Spark keeps as state of the stream.

The module is shipped to Python workers by value, because those that prepare such state do
not get the driver's module path.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

VALUES = ["avg_gear", "avg_speed", "avg_rpm"]
COMPARED_SCHEMA = (
    "car_id bigint, start timestamp, avg_gear double, avg_speed double, avg_rpm double, "
    "last_avg_gear double, last_avg_speed double, last_avg_rpm double"
)
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LastWindow(StatefulProcessor):
    """Adds to each closed window the means of the car's nearest earlier one, also from earlier triggers.

    The state is one row for each car. A trigger holds at most one window of a car for
    each second that it covers.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._last = handle.getValueState("last", ", ".join(f"{v} double" for v in VALUES))

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        windows = pd.concat(list(rows)).sort_values("start", ignore_index=True)
        before = windows[VALUES].shift(1)
        if self._last.exists():
            before.loc[0] = list(self._last.get())
        self._last.update(tuple(windows[VALUES].iloc[-1].tolist()))
        yield windows[["car_id", "start", *VALUES]].join(before.add_prefix("last_"))

    def close(self) -> None:
        pass


def with_last_window(windows: DataFrame) -> DataFrame:
    """A stream of closed car windows, each with the car's last one (columns ``last_*``).

    Only the start says which window it is. Its end is left out, because every window of a
    car goes through a shuffle and a Python worker here.
    """
    return windows.drop("end").groupBy("car_id").transformWithStateInPandas(LastWindow(), COMPARED_SCHEMA, "append", "none")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which this kind of state needs."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
