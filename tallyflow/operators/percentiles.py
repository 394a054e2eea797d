"""Exact percentiles of any numeric column, without shuffling a whole group to one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.measures import row_count, sum_or_zero
from tallyflow.functions.times import floor_div
from tallyflow.operators.ordered import MergeableAggregate, with_window_aggregates
from tallyflow.operators.skew import SplitWindow


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the percentiles in `percents` and the non-null count n (`value_count`) per group.

    Percentile p is the value at zero-based index min(floor(n * p / 100), n - 1) in ascending
    order, so it is always an observed value, and 100 gives the maximum. `counts` maps output
    column names to conditions on `value_col`; matching rows are counted in the same pass.
    """
    if not all(0 <= percent <= 100 for percent in percents.values()):
        raise ValueError(f"percentiles must lie from 0 to 100, got {dict(percents)}")
    value, weight = F.col(value_col), F.col("_weight")
    histogram = (
        df.where(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(row_count().alias("_weight"))
    )
    weight_sum = MergeableAggregate(F.sum, weight)
    value_window = SplitWindow.fixed(keys, [value_col], magnitude_chunk(value))
    cumulative_counts = with_window_aggregates(
        histogram,
        value_window,
        running={"_through": weight_sum},
        overall={"_total": weight_sum},
    )

    def compute_percentile(percent: int) -> Column:
        total = F.col("_total")
        index = F.least(floor_div(total * percent, 100), total - 1)
        return F.min(F.when(F.col("_through") > index, value))

    return cumulative_counts.groupBy(*keys).agg(
        F.sum(weight).alias("value_count"),
        *(
            sum_or_zero(F.when(condition, weight)).alias(name)
            for name, condition in (counts or {}).items()
        ),
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percents.items()
        ),
    )


def magnitude_chunk(value: Column) -> Column:
    """Map a value to an order-preserving, log-scale chunk ID (about 100 chunks per doubling)."""
    double_value = value.cast("double")
    return (F.signum(double_value) * F.floor(F.log1p(F.abs(double_value)) * 150)).cast(
        "long"
    )
