"""Top-N row selection, per group and overall.

Spark applies a literal limit on a row number both before and after the shuffle, so each task
shuffles at most that many rows per group, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top `limit` rows per group by `order_cols`, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by `order_cols`."""
    return top_per_group(df, keys, order_cols, 1, "_position").drop("_position")


def top_overall(
    df: DataFrame, order_cols: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows by `order_cols`, with a 1-based `position`."""
    top_rows = df.orderBy(*order_cols).limit(limit)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_cols))
    )
