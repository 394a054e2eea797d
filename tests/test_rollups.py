"""Tests for windowed metric aggregations."""

from __future__ import annotations

import pytest

from tallyflow.functions.times import HOUR, MINUTE
from tallyflow.operators import rollups
from tallyflow.operators.selection import valid
from tallyflow.schemas import EVENT_TYPES, MEASURES, METRICS, require_schema
from tallyflow.sources.parquet import read_events
from tests.builders import (
    NOW,
    at,
    error,
    make_events_df,
    collect_rows,
    purchase,
    collect_sorted_rows,
    view,
)


def compute_measures(*events):
    return collect_sorted_rows(
        rollups.window_metrics(make_events_df(*events)), "region", *MEASURES
    )


def test_view_with_null_duration_is_counted_but_excluded_from_average():
    views = (
        view("12:00", duration_ms=10),
        view("12:02", duration_ms=50),
        view(duration_ms=None),
    )
    assert compute_measures(*views) == [("unknown", 3, 30.0, None, None, 0, 0, 0, 0)]


def test_purchases_are_summed_by_region_without_rounding():
    purchases = [purchase(amount_usd=amount) for amount in (100.0, 0.0625, None)]
    assert compute_measures(
        *purchases, purchase(amount_usd=None, region="eu-west")
    ) == [
        ("eu-west", 1, None, None, None, 0, 0, 0, 0),
        ("us-east", 3, None, 100.0625, 50.03125, 0, 0, 0, 0),
    ]


def test_unknown_severity_only_increments_event_count():
    levels = ["info", "error", "error", "critical", "CRITICAL", None]
    assert compute_measures(*(error(severity=level) for level in levels)) == [
        ("api-gateway", 6, None, None, None, 1, 0, 2, 1)
    ]


def test_fields_of_other_event_types_are_ignored():
    assert compute_measures(
        view(amount_usd=5.0, severity="error"), purchase(duration_ms=7)
    ) == [
        ("unknown", 1, 1000.0, None, None, 0, 0, 0, 0),
        ("us-east", 1, None, 10.0, 10.0, 0, 0, 0, 0),
    ]


def test_windows_are_half_open():
    events = make_events_df(view("12:04:59.999999"), view("12:05"))
    assert collect_sorted_rows(
        rollups.window_metrics(events), "window_start", "window_end"
    ) == [
        (at("12:00"), at("12:05")),
        (at("12:05"), at("12:10")),
    ]
    assert collect_rows(
        rollups.window_metrics(events, rollups.FIFTEEN_MINUTES), "event_count"
    ) == [(2,)]


def test_rows_with_write_timestamp_match_metrics_schema():
    metrics_df = rollups.with_write_timestamp(
        rollups.window_metrics(make_events_df(view())), NOW
    )
    assert collect_rows(require_schema(metrics_df, METRICS), "updated_at") == [(NOW,)]


def test_union_of_per_type_metrics_matches_combined_metrics(spark, datasets):
    events = valid(read_events(spark, datasets["awkward"]))
    views, purchases, errors = (
        rollups.window_metrics_for_type(events, event_type)
        for event_type in EVENT_TYPES
    )
    assert collect_sorted_rows(
        views.union(purchases).union(errors)
    ) == collect_sorted_rows(rollups.window_metrics(events))
    with pytest.raises(ValueError, match="event_type"):
        rollups.window_metrics_for_type(events, "click")


def test_rolled_up_minute_totals_match_direct_hourly_aggregation(spark, datasets):
    events = valid(read_events(spark, datasets["awkward"]))
    rollup_df = rollups.totals_to_metrics(
        rollups.roll_up_totals(rollups.window_totals(events, MINUTE), HOUR)
    )
    assert collect_sorted_rows(rollup_df) == collect_sorted_rows(
        rollups.window_metrics(events, HOUR)
    )
