"""SparkSession creation and temporary configuration overrides."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# These don't affect results; every job also runs in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Per session and config key: the original value, followed by each active override in order.
_conf_overrides: WeakKeyDictionary[
    SparkSession, dict[str, dict[object, str | None]]
] = WeakKeyDictionary()
_conf_overrides_lock = threading.Lock()


def build_session(
    name: str = "tallyflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use every core and every shuffle partition."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit.

    Contexts in different threads may overlap. The original value is restored when the last exits.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token = object()
    with _conf_overrides_lock:
        overrides = _conf_overrides.setdefault(spark, {})
        values = overrides.get(name) or {None: spark.conf.get(name, None)}
        spark.conf.set(name, value)
        overrides[name] = {**values, token: value}
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del overrides[name][token]
            *earlier_values, value_to_restore = overrides[name].values()
            if not earlier_values:
                del overrides[name]
            if value_to_restore is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_to_restore)
