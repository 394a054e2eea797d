"""Common filters over stored events. All filters are pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type, is_valid
from tallyflow.schemas import PAGEVIEW, PURCHASE, SYSTEM_ERROR


def valid(events: DataFrame) -> DataFrame:
    """Return events with a known type and a non-null event time."""
    return events.where(is_valid())


def normalize_invalid_events(events: DataFrame) -> DataFrame:
    """Null out the type and region of invalid events and use their broker time as `event_ts`.

    This lets one rollup count both valid and invalid events, with the latter under a null type.
    """
    replacements = {
        name: F.when(is_valid(), F.col(name)) for name in ("event_type", "region")
    }
    replacements["event_ts"] = F.when(is_valid(), F.col("event_ts")).otherwise(
        F.col("ingest_ts")
    )
    return events.withColumns(replacements)


def filter_event_types(
    events: DataFrame, event_types: Sequence[str], *required_columns: str
) -> DataFrame:
    """Return events of `event_types` with non-null `event_ts` and `required_columns`."""
    condition = is_event_type(*event_types)
    for column in ("event_ts", *required_columns):
        condition &= F.col(column).isNotNull()
    return events.where(condition)


def pageviews(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return valid page views with non-null `required_columns`."""
    return filter_event_types(events, [PAGEVIEW], *required_columns)


def purchases(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return valid purchases with non-null `required_columns`."""
    return filter_event_types(events, [PURCHASE], *required_columns)


def errors(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return valid system errors with non-null `required_columns`."""
    return filter_event_types(events, [SYSTEM_ERROR], *required_columns)


def filter_user_activity(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return valid page views and purchases with non-null `user_id` and `required_columns`."""
    return filter_event_types(
        events, [PAGEVIEW, PURCHASE], "user_id", *required_columns
    )


def deduplicate_records(events: DataFrame, *columns: str) -> DataFrame:
    """Select `record_id` and `columns`, dropping duplicates caused by replayed writes."""
    return events.select("record_id", *columns).distinct()


def time_slice_predicates(
    df: DataFrame, time_column: str, num_slices: int
) -> list[Column]:
    """Return predicates that split `df` by time into at most `num_slices` similar-sized slices."""
    return predicates_from_boundaries(
        time_column, time_slice_boundaries(df, time_column, num_slices)
    )


def time_slice_boundaries(
    df: DataFrame, time_column: str, num_slices: int
) -> list[int]:
    """Return the boundaries used by `time_slice_predicates`, in epoch microseconds."""
    if num_slices < 2:
        return []
    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = df.agg(
        F.percentile_approx(F.unix_micros(time_column), probabilities, 100 * num_slices)
    ).first()[0]
    return sorted(set(quantiles or ()))


def predicates_from_boundaries(
    time_column: str, boundaries: Sequence[int]
) -> list[Column]:
    """Return one range predicate per boundary, plus one for rows after the last boundary.

    `boundaries` are inclusive upper bounds and must be in ascending order.
    """
    upper_bounds = [
        F.col(time_column) <= F.timestamp_micros(F.lit(boundary))
        for boundary in boundaries
    ]
    bounds = pairwise([F.lit(False), *upper_bounds, F.lit(True)])
    return [~up_to_start & up_to_end for up_to_start, up_to_end in bounds]
