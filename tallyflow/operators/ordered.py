"""Running totals, previous rows and as-of joins over a `SplitWindow`.

The window runs inside each chunk of a key. What the key's other chunks contribute is aggregated
first, and enters the chunk as one extra row at its head. No join is needed, and null keys form a
group like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyflow.functions.times import floor_div, to_micros
from tallyflow.operators.skew import SplitWindow


class MergeableAggregate(NamedTuple):
    """An aggregate that also merges its own partial results: `F.sum`, `F.min` or `F.max`."""

    merge: Callable[[Column | str], Column]
    value: Column


def with_window_aggregates(
    rows: DataFrame,
    window: SplitWindow,
    running: Mapping[str, MergeableAggregate] | None = None,
    overall: Mapping[str, MergeableAggregate] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add `overall` folds of each key, and `running` ones from its first row through each row.

    Unless `inclusive`, running folds stop just before the row.
    """
    running, overall = running or {}, overall or {}

    def results(in_chunk: WindowSpec) -> dict[str, Column]:
        so_far = in_chunk.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        columns = {
            name: fold.merge(name).over(so_far) for name, fold in running.items()
        }
        for name, fold in overall.items():
            columns[name] = fold.merge(name).over(_unbounded_frame(in_chunk))
            if window.chunk is not None:
                from_head = F.first(name).over(_unbounded_frame(in_chunk))
                columns[name] = F.when(F.isnull("_chunk"), columns[name]).otherwise(
                    from_head
                )
        return columns

    return _aggregate_over_chunks(rows, window, running, overall, results)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **folds: MergeableAggregate,
) -> DataFrame:
    """Add aggregates of each row's whole group, salting hot groups by the columns `spread_by`."""
    return with_window_aggregates(
        rows, SplitWindow.salted(rows, keys, spread_by), overall=folds
    )


def with_row_number(
    rows: DataFrame, window: SplitWindow, name: str = "position"
) -> DataFrame:
    """Number the rows of each key from 1, as a 64-bit column."""
    return with_window_aggregates(
        rows, window, running={name: MergeableAggregate(F.sum, F.lit(1))}
    )


def with_previous(rows: DataFrame, window: SplitWindow, *columns: str) -> DataFrame:
    """Add the struct `previous`: the order and `columns` of the key's preceding row, if any."""
    last_row = {
        "previous": MergeableAggregate(F.max, F.struct(*window.order, *columns))
    }
    return _aggregate_over_chunks(
        rows,
        window,
        last_row,
        {},
        lambda in_chunk: {"previous": F.lag("previous").over(in_chunk)},
    )


def as_of_join(
    probes: DataFrame, marks: DataFrame, window: SplitWindow, name: str = "latest"
) -> DataFrame:
    """Give each probe, as the struct `name`, the key's latest mark at or before it.

    The time is the first column of the window's order; further ones only spread simultaneous
    probes. The struct holds the time and the marks' other columns, whose greatest values, in that
    order, settle ties. It is null without such a mark, and null keys match nothing.
    """
    time = window.order[0]
    place = [*window.keys, time]
    payload = F.struct(
        time, *(column for column in marks.columns if column not in place)
    )
    offers = marks.dropna(subset=place).select(*place, payload.alias(name))
    return _aggregate_as_of(
        _union_as_of_inputs(probes, offers),
        window,
        {name: MergeableAggregate(F.max, F.col(name))},
    )


def aggregate_following(
    probes: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    time: str,
    span: timedelta,
    **folds: MergeableAggregate,
) -> DataFrame:
    """Add to each distinct probe `folds` of the key's marks after it, by at most `span`.

    With time cut into blocks as long as the span, a probe's range is the rest of its own block
    plus the start of the next. Both are running aggregates, one read backwards and one forwards,
    so probes and marks are never paired up. The inputs are read more than once.
    """
    length = to_micros(span)
    moment = F.unix_micros(time)
    block = floor_div(moment, length)

    def placed(
        rows: DataFrame, back: Sequence[Column], ahead: Sequence[Column]
    ) -> DataFrame:
        """Each row twice: at a block and position of the backward run, and of the forward one."""
        places = F.stack(F.lit(2), F.lit(False), *back, F.lit(True), *ahead)
        spread = F.hash(*rows.columns).alias("_spread")
        return rows.select("*", spread, places.alias("_ahead", "_block", "_position"))

    # Marks take the even positions, and a probe the odd one just after the last mark in its range.
    asked = placed(
        probes, (block, -2 * moment - 1), (block + 1, 2 * (moment + length) + 1)
    )
    offered = placed(marks, (block, -2 * moment), (block, 2 * moment))
    runs = [*keys, "_ahead", "_block"]
    order = ["_position", "_spread"]
    values = (fold.value.alias(name) for name, fold in folds.items())
    merged = _union_as_of_inputs(asked, offered.select(*runs, *order, *values))
    window = SplitWindow.sampled(merged, runs, order)
    partial_folds = {
        name: MergeableAggregate(fold.merge, F.col(name))
        for name, fold in folds.items()
    }
    return (
        _aggregate_as_of(merged, window, partial_folds)
        .groupBy(*probes.columns)
        .agg(*(fold.merge(name).alias(name) for name, fold in folds.items()))
    )


def _union_as_of_inputs(probes: DataFrame, marks: DataFrame) -> DataFrame:
    return probes.withColumn("_is_probe", F.lit(True)).unionByName(
        marks, allowMissingColumns=True
    )


def _aggregate_as_of(
    merged: DataFrame, window: SplitWindow, folds: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """The probes, with `folds` of the marks up to them. Nulls sort first, and so marks do."""
    marks_first = replace(window, order=[*window.order, "_is_probe"])
    return (
        with_window_aggregates(merged, marks_first, folds)
        .where("_is_probe")
        .drop("_is_probe")
    )


def _aggregate_over_chunks(
    rows: DataFrame,
    window: SplitWindow,
    running: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
    results: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Put each fold's value in its column, head the chunks, and compute `results` in each."""
    valued = rows.withColumns(
        {name: fold.value for name, fold in {**running, **overall}.items()}
    )
    order = window.order or [F.lit(True)]
    if window.chunk is None:
        return valued.withColumns(
            results(Window.partitionBy(*window.keys).orderBy(*order))
        )

    chunked = valued.withColumn("_chunk", window.chunk)
    heads = _chunk_seed_rows(
        chunked.where(F.isnotnull("_chunk")), window.keys, running, overall
    )
    in_chunk = Window.partitionBy(*window.keys, "_chunk").orderBy(
        F.isnull("_is_head"), *order
    )
    return (
        chunked.unionByName(heads, allowMissingColumns=True)
        # The window alone would be content with rows that are already partitioned by key.
        .repartition(*window.keys, "_chunk")
        .withColumns(results(in_chunk))
        .where(F.isnull("_is_head"))
        .drop("_chunk", "_is_head")
    )


def _chunk_seed_rows(
    split: DataFrame,
    keys: Sequence[str],
    running: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """One row per chunk: `running` folds of its key's earlier chunks, `overall` ones of all."""
    chunks = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
    every = _unbounded_frame(chunks)
    return (
        split.groupBy(*keys, "_chunk")
        .agg(
            *(
                fold.merge(name).alias(name)
                for name, fold in {**running, **overall}.items()
            )
        )
        .select(
            *keys,
            "_chunk",
            *(
                fold.merge(name).over(earlier).alias(name)
                for name, fold in running.items()
            ),
            *(
                fold.merge(name).over(every).alias(name)
                for name, fold in overall.items()
            ),
            F.lit(True).alias("_is_head"),
        )
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
