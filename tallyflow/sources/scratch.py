"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from tallyflow.session import is_local
from tallyflow.sources.storage import Folder

_Arguments = ParamSpec("_Arguments")

_scoped_iterations: ContextVar[list[Iterations] | None] = ContextVar(
    "in_scope", default=None
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A path that nobody has used, below the folder named by `spark.checkpoint.dir`."""
    root = _get_scratch_root(spark)
    return root.path_of(root.new_name(label))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a Parquet table in scratch space and read it back, so it is computed once.

    This truncates the lineage and gives the optimizer the actual size instead of an estimate. The
    table remains until an enclosing `scratch_scope` or `releases_scratch` function deletes it.
    """
    return Iterations(df.sparkSession, "step").advance(df)


@contextmanager
def scratch_scope() -> Iterator[list[Iterations]]:
    """Track the intermediate tables written inside the block, and delete them on exit.

    DataFrames that were built in the block must also be consumed in it.
    """
    tables: list[Iterations] = []
    token = _scoped_iterations.set(tables)
    try:
        yield tables
    finally:
        _scoped_iterations.reset(token)
        for table in tables:
            table.discard()


def releases_scratch(
    build: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate `build` to delete any of its intermediate tables that its result doesn't reference."""

    @functools.wraps(build)
    def build_and_release(
        *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> DataFrame:
        with scratch_scope() as tables:
            result = build(*args, **kwargs)
            referenced = _find_referenced_tables(result, tables) if tables else []
            tables[:] = [table for table in tables if table not in referenced]
        _register_with_scope(referenced)
        return result

    return build_and_release


class Iterations:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._root = _get_scratch_root(spark)
        self._label = label
        self.name: str | None = None
        _register_with_scope([self])

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint `state` and read it back. This invalidates the previously returned DataFrame."""
        name = self._root.new_name(self._label)
        state.write.parquet(self._root.path_of(name))
        self.discard()
        self.name = name
        return state.sparkSession.read.schema(state.schema).parquet(
            self._root.path_of(name)
        )

    def discard(self) -> None:
        """Delete the latest checkpoint."""
        if self.name:
            self._root.discard(self.name)
            self.name = None


def _find_referenced_tables(
    result: DataFrame, tables: list[Iterations]
) -> list[Iterations]:
    """Return the tables that `result` reads.

    `inputFiles` ignores subqueries, so a plan with any subquery is assumed to read all tables.
    """
    if not result._jdf.queryExecution().analyzed().subqueriesAll().isEmpty():
        return list(tables)
    input_folders = {path.split("/")[-2] for path in result.inputFiles()}
    return [table for table in tables if table.name in input_folders]


def _register_with_scope(tables: list[Iterations]) -> None:
    if (scope := _scoped_iterations.get()) is not None:
        scope.extend(tables)


def _get_scratch_root(spark: SparkSession) -> Folder:
    """Return the scratch root under the checkpoint directory.

    Only a local session may leave that directory unset; it then falls back to a temporary one.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(
        spark, f"{(checkpoint_dir or _get_local_temp_dir()).rstrip('/')}/tallyflow"
    )


@functools.cache
def _get_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tallyflow-')}"
