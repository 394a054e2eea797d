"""Test chunked window calculations against pure-Python references across chunking strategies."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyflow.functions.times import floor_div
from tallyflow.operators import ordered
from tallyflow.operators.ordered import MergeableAggregate
from tallyflow.operators.percentiles import exact_percentiles, magnitude_chunk
from tallyflow.operators.skew import SplitWindow
from tests.builders import NOW, make_df_from_ddl, collect_rows, collect_sorted_rows

SCHEMA = "id int, key string, time long, value int"

chunk_widths = pytest.mark.parametrize("width", [1, 7, 10_000, "whole", "sampled"])

pytestmark = pytest.mark.usefixtures("splitting_small_keys")


def make_split_window(rows, width):
    partition_cols = ["key"]
    order_cols = ["time", "id"]
    if width == "sampled":
        window = SplitWindow.sampled(
            make_df_from_ddl(SCHEMA, *rows), partition_cols, order_cols
        )
        assert window.chunk is not None
        return window
    return SplitWindow(
        partition_cols,
        order_cols,
        None if width == "whole" else floor_div(F.col("time"), width),
    )


def random_rows(seed, count=300):
    rng = Random(seed)
    keys = ["hot"] * 18 + [None] * 6 + ["a", "b", "c", "d", "e", ""]
    return [
        (
            row_id,
            rng.choice(keys),
            rng.randint(-40, 40),
            rng.choice([None, -3, 1, 5, 8]),
        )
        for row_id in range(count)
    ]


def rows_up_to_current(rows, row):
    """Return rows with the same key up to and including `row`, ordered by time and id."""
    partition_rows = (other for other in rows if other[1] == row[1])
    return sorted(
        (other for other in partition_rows if (other[2], other[0]) <= (row[2], row[0])),
        key=lambda other: (other[2], other[0]),
    )


@chunk_widths
def test_running_and_overall_aggregates(width):
    rows, value = random_rows(1), F.col("value")
    result_df = ordered.with_window_aggregates(
        make_df_from_ddl(SCHEMA, *rows),
        make_split_window(rows, width),
        running={
            "place": MergeableAggregate(F.sum, F.lit(1)),
            "peak": MergeableAggregate(F.max, value),
        },
        overall={"total": MergeableAggregate(F.sum, value)},
    )
    assert collect_sorted_rows(result_df, "id", "place", "peak", "total") == [
        (
            row[0],
            len(rows_up_to_current(rows, row)),
            max(
                (
                    other[3]
                    for other in rows_up_to_current(rows, row)
                    if other[3] is not None
                ),
                default=None,
            ),
            sum(other[3] or 0 for other in rows if other[1] == row[1]),
        )
        for row in rows
    ]


@chunk_widths
def test_with_previous_crosses_chunk_boundaries(width):
    rows = random_rows(2)
    result_df = ordered.with_previous(
        make_df_from_ddl(SCHEMA, *rows), make_split_window(rows, width)
    )
    assert collect_sorted_rows(result_df, "id", "previous.id") == [
        (row[0], ([(None,)] + rows_up_to_current(rows, row))[-2][0]) for row in rows
    ]


@chunk_widths
def test_as_of_join_selects_latest_row_and_never_matches_null_keys(width):
    left_rows = random_rows(3)
    right_rows = random_rows(4, count=60)
    result_df = ordered.as_of_join(
        make_df_from_ddl(SCHEMA, *left_rows),
        make_df_from_ddl(SCHEMA, *right_rows),
        make_split_window(left_rows, width),
    )

    def get_latest_id(key, time):
        matches = (
            row
            for row in right_rows
            if key is not None and row[1] == key and row[2] <= time
        )
        return max(((row[2], row[0]) for row in matches), default=(None, None))[1]

    assert collect_sorted_rows(result_df, "id", "latest.id") == [
        (row[0], get_latest_id(row[1], row[2])) for row in left_rows
    ]


def test_aggregate_following_excludes_start_and_includes_end_of_range():
    def make_timestamped_input(rows):
        keyed_rows = [row for row in rows if row[1] is not None]
        timestamped_rows = [
            (n, key, NOW + timedelta(seconds=time), value)
            for n, key, time, value in keyed_rows
        ]
        return keyed_rows, make_df_from_ddl(
            SCHEMA.replace("time long", "time timestamp"), *timestamped_rows
        )

    (left_rows, left_df), (right_rows, right_df) = make_timestamped_input(
        random_rows(5)
    ), make_timestamped_input(random_rows(6))
    result_df = ordered.aggregate_following(
        left_df,
        right_df,
        ["key"],
        "time",
        timedelta(seconds=6),
        hits=MergeableAggregate(F.sum, F.lit(1)),
    )
    assert collect_sorted_rows(result_df, "id", "hits") == [
        (
            row_id,
            sum(row[1] == key and time < row[2] <= time + 6 for row in right_rows)
            or None,
        )
        for row_id, key, time, _ in left_rows
    ]


def test_magnitude_chunk_is_non_decreasing():
    values = [
        -(2**63),
        -1001,
        -1000,
        -1,
        0,
        1,
        2,
        1000,
        1001,
        2**53,
        2**53 + 1,
        2**63 - 1,
    ]
    values_df = make_df_from_ddl("value long", *((value,) for value in values))
    chunks = collect_rows(values_df.select(magnitude_chunk(F.col("value"))))
    assert chunks == sorted(chunks)


def test_percentiles_are_observed_values_without_interpolation():
    rng = Random(7)
    groups = {
        "four": [10, 20, 30, 40],
        "one": [-5],
        "wide": [
            round(rng.lognormvariate(5, 4)) * rng.choice([1, 1, -1]) for _ in range(997)
        ],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percents = {"p0": 0, "p50": 50, "p99": 99, "p100": 100}
    result_df = exact_percentiles(
        make_df_from_ddl("key string, value long", *rows), ["key"], "value", percents
    )

    def compute_percentile(values, percent):
        return sorted(values)[min(len(values) * percent // 100, len(values) - 1)]

    assert collect_sorted_rows(result_df) == [
        (
            key,
            len(values),
            *(compute_percentile(values, percent) for percent in percents.values()),
        )
        for key, values in groups.items()
    ]
    assert compute_percentile(groups["four"], 50) == 30
