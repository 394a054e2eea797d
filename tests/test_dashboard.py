"""Test individual dashboard queries and their consistency with batch request serving."""

from __future__ import annotations

import json
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyflow.functions.measures import error_rate, gauge, health_band
from tallyflow.functions.text import words
from tallyflow.operators import live, search, series, sessions
from tallyflow.operators.parameters import InvalidParameter
from tallyflow.operators.selection import valid
from tallyflow.operators.versions import get_latest_versions
from tallyflow.plans.dashboard import jobs
from tallyflow.schemas import SESSION_STORE, SNAPSHOTS
from tallyflow.sources.parquet import read_events, read_table
from tests.builders import (
    NOW,
    at,
    error,
    make_events_df,
    make_df,
    make_df_from_ddl,
    collect_rows,
    make_metrics_log_df,
    metric,
    make_metrics_df,
    add_sequence_numbers,
    collect_sorted_rows,
    view,
    write_tables,
)


def purchase_metric(time, region, total=10.0):
    return metric(
        time,
        event_type="purchase",
        region=region,
        purchase_total_usd=total,
        avg_amount_usd=total,
    )


def test_queries_use_latest_version_per_key():
    log_df = make_metrics_log_df(
        metric(event_count=2, region=None),
        metric(event_count=9, region="unknown", updated_at=at("12:01")),
        metric(event_count=5, region=None, updated_at=at("12:01")),
    )
    assert collect_rows(series.timeseries(get_latest_versions(log_df), now=NOW)) == [
        (at("12:00"), 5.0)
    ]


def test_range_scan_filters_on_window_start_with_inclusive_bounds():
    metrics_df = make_metrics_df(*map(metric, ["12:00", "12:05", "12:10", "12:15"]))
    result_df = series.range_scan(
        metrics_df, at("12:01"), at("12:10"), event_type="", region=None
    )
    assert collect_sorted_rows(result_df, "window_start") == [
        (at("12:05"),),
        (at("12:10"),),
    ]


def test_timeseries_zero_fills_interior_gaps_for_sums_but_not_averages():
    metrics_df = make_metrics_df(
        metric("12:00", 2, avg_duration_ms=10.0),
        metric("12:10", 3, avg_duration_ms=20.0),
    )

    def collect_timeseries(name):
        return collect_rows(
            series.timeseries(metrics_df, name, granularity="5m", now=NOW)
        )

    assert collect_timeseries("event_count") == [
        (at("12:00"), 2.0),
        (at("12:05"), 0.0),
        (at("12:10"), 3.0),
    ]
    assert collect_timeseries("avg_duration_ms") == [
        (at("12:00"), 10.0),
        (at("12:10"), 20.0),
    ]


@pytest.mark.parametrize(("weighted", "mean"), [(False, 150.0), (True, 175.0)])
def test_average_rollup_respects_weighted_flag(weighted, mean):
    metrics_df = make_metrics_df(
        metric("12:00", 1, avg_duration_ms=100.0),
        metric("12:05", 3, avg_duration_ms=200.0),
        metric("12:10", 50),
    )
    timeseries_df = series.timeseries(
        metrics_df, "avg_duration_ms", weighted=weighted, now=NOW
    )
    assert collect_rows(timeseries_df, "metric_value") == [(mean,)]


@pytest.mark.parametrize(
    ("name", "absent"), [("purchase_total_usd", 0), ("avg_amount_usd", None)]
)
def test_top_n_ranks_groups_with_missing_metric_last_by_name(name, absent):
    metrics_df = make_metrics_df(
        metric("23:30", event_type="system_error"),
        metric("23:30"),
        purchase_metric("23:00", "us-east"),
    )
    assert collect_rows(
        series.top_n(metrics_df, name, dimension="event_type", now=NOW)
    ) == [
        (1, "purchase", 10.0),
        (2, "pageview", absent),
        (3, "system_error", absent),
    ]


@pytest.mark.parametrize(
    ("ask", "arguments", "at_fault"),
    [
        (series.timeseries, {"metric": "revenue"}, "metric"),
        (series.timeseries, {"granularity": "2m"}, "granularity"),
        (series.top_n, {"metric": ""}, "metric"),
        (series.top_n, {"dimension": "user_id"}, "dimension"),
        (series.top_n, {"lookback": "3h"}, "lookback"),
        (series.top_n, {"limit": 0}, "row_limit"),
        (series.top_n, {"limit": 101}, "row_limit"),
    ],
)
def test_invalid_parameter_raises_with_parameter_name(ask, arguments, at_fault):
    with pytest.raises(InvalidParameter) as exc_info:
        ask(make_metrics_df(), **arguments)
    assert exc_info.value.parameter == at_fault


def test_reports_reasons_for_missing_series_empty_searches_and_reversed_ranges(
    spark, tmp_path
):
    request_params = [
        {"endpoint": "timeseries", "event_type": "pageview", "region": "us-east"},
        {"endpoint": "timeseries", "event_type": "pageview", "region": "payment-svc"},
        {"endpoint": "timeseries", "event_type": "pageview", "region": "mars"},
        {"endpoint": "search", "search_text": " ?! "},
        {
            "endpoint": "search",
            "search_text": "cart",
            "range_start": NOW,
            "range_end": at("12:00"),
        },
        {"endpoint": "timeseries", "range_start": at("12:00", days=1)},
        {
            "endpoint": "search",
            "search_text": "cart",
            "range_start": at("12:00", days=1),
        },
    ]
    log_rows = [metric(), metric(event_type="system_error", region="payment-svc")]
    data_dir = write_tables(
        tmp_path,
        dashboard_requests=add_sequence_numbers(
            [{"requested_at": NOW, **params} for params in request_params], "request_id"
        ),
        metrics_log=add_sequence_numbers(log_rows, "doc_id"),
    )
    assert collect_sorted_rows(
        jobs.refused_requests(spark, data_dir), "request_id", "parameter", "reason"
    ) == [
        (2, "series", "not_found"),
        (3, "region", "not_found"),
        (4, "search_text", "matches_nothing"),
        (5, "range", "matches_nothing"),
        (6, "range", "matches_nothing"),
    ]


def test_serving_job_writes_rejected_requests(spark, tmp_path):
    request_params = [
        {"metric": "x", "granularity": "2m"},
        {"granularity": "1d"},
        {"dimension": "x"},
    ]
    requests = [
        {"endpoint": "timeseries", "requested_at": NOW, **params}
        for params in request_params
    ]
    data_dir = write_tables(
        tmp_path / "in", dashboard_requests=add_sequence_numbers(requests, "request_id")
    )
    jobs.serve_timeseries_requests(spark, data_dir, output_dir=str(tmp_path / "out"))
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "refused"))
    assert collect_sorted_rows(rejected_df, "request_id", "parameter") == [
        (1, "granularity"),
        (1, "metric"),
    ]


@pytest.mark.parametrize(
    "job",
    [jobs.live_snapshot, jobs.serve_timeseries_requests, jobs.serve_top_n_requests],
)
def test_unreadable_metrics_table_raises_instead_of_reporting_no_traffic(
    spark, tmp_path, job
):
    with pytest.raises(AnalysisException):
        job(spark, str(tmp_path / "nowhere"))
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(pa.table({"something_else": [1]}), f"{data_dir}/metrics_log.parquet")
    with pytest.raises(ValueError, match="lacks the columns"):
        job(spark, data_dir)


@pytest.mark.parametrize(("latest_rows", "revenue"), [(5, 50.0), (None, 80.0)])
def test_live_revenue_sums_latest_purchase_rows_up_to_limit(latest_rows, revenue):
    recent_rows = [
        purchase_metric(time, region)
        for time in ("23:50", "23:55")
        for region in "abcd"
    ]
    snapshot_df = live.snapshot(
        make_metrics_df(*recent_rows, purchase_metric("23:45", "a")), NOW, latest_rows
    )
    assert collect_rows(snapshot_df, "purchase", "purchase_usd") == [(8, revenue)]


def test_snapshot_without_recent_metrics_is_all_zeros():
    snapshot_df = live.snapshot(make_metrics_df(metric("12:00")), NOW)
    assert collect_rows(snapshot_df, *SNAPSHOTS.names, "event_type_counts") == [
        (NOW, 0, 0, 0, 0, 0.0, 0.0, [])
    ]


def test_snapshot_is_written_in_dashboard_json_format(spark, tmp_path):
    log_rows = [
        metric("23:55", 30),
        metric("23:55", event_type="system_error"),
        purchase_metric(NOW, "a", 7.5),
    ]
    data_dir = write_tables(
        tmp_path / "in", metrics_log=add_sequence_numbers(log_rows, "doc_id")
    )
    jobs.live_snapshot(spark, data_dir, output_dir=str(tmp_path / "out"))
    [file] = (tmp_path / "out" / "snapshot").glob("*.json")
    assert json.loads(file.read_text()) == {
        "ts": "2026-09-30T00:00:00.000+00:00",
        "event_type_counts": {"pageview": 30, "purchase": 1, "system_error": 1},
        "purchase_total_usd": 7.5,
        "error_rate": 3.12,
    }


def test_far_future_window_is_included_in_all_subsequent_snapshots():
    far_future = at("12:00").replace(year=9000)
    log_df = make_metrics_log_df(
        metric(far_future, 5, updated_at=at("12:00")),
        metric(far_future, 1, region="late"),
    )
    assert collect_sorted_rows(live.build_snapshot_history(log_df), "ts", "total") == [
        (at("12:00"), 5),
        (far_future, 6),
    ]


def test_nested_stats_lists_latest_rows_per_event_type_in_order():
    rows = [
        metric(time, 2, region=region)
        for time in ("23:50", "23:55")
        for region in "cba"
    ]
    [(event_type, total, latest)] = collect_rows(
        live.nested_stats(make_metrics_df(*rows), NOW)
    )
    assert (event_type, total) == ("pageview", 12)
    assert [(row["window_start"].minute, row["region"]) for row in latest] == [
        (55, "a"),
        (55, "b"),
        (55, "c"),
        (50, "a"),
        (50, "b"),
    ]


def test_error_rate_matches_exact_ratio_rounded_half_even():
    pairs = [
        (errors, total)
        for total in (1, 32, 600, 4000, 20_000)
        for errors in range(total + 1)
    ]
    counts_df = make_df_from_ddl("errors long, total long", *pairs, (0, 0))
    expected = [
        (float(round(Fraction(100 * errors, total), 2)),) for errors, total in pairs
    ]
    assert collect_rows(
        counts_df.select(error_rate(F.col("errors"), F.col("total")))
    ) == [*expected, (0.0,)]


def test_gauge_clamping_and_health_band_thresholds():
    expected_by_rate = {
        None: (0.0, "ok"),
        -1.0: (0.0, "ok"),
        4.99: (4.99, "ok"),
        5.0: (5.0, "warning"),
        10.0: (10.0, "critical"),
        35.0: (20.0, "critical"),
    }
    rates_df = make_df_from_ddl("rate double", *((rate,) for rate in expected_by_rate))
    rate = F.col("rate")
    assert collect_rows(rates_df.select(gauge(rate), health_band(rate))) == list(
        expected_by_rate.values()
    )


def test_words_extracts_unicode_alphanumeric_tokens():
    texts_df = make_df_from_ddl(
        "a string, b string", ("Sign-in_2 REFUSÉ", "İz 索引½x"), (None, "?!")
    )
    assert collect_rows(texts_df.select(words("a", "b"))) == [
        (["sign", "in", "2", "refusé", "İz".lower(), "索引", "x"],),
        ([],),
    ]


def test_search_requires_all_terms_and_returns_distinct_records_newest_first():
    duplicate = error("12:01", message="shard 7 FAILED", record_id=9)
    events_df = make_events_df(
        view("12:00", "/failed/shard"), error(message="shard"), duplicate, duplicate
    )
    assert collect_rows(
        search.search_events(events_df, "Failed, shard"), "position", "record_id"
    ) == [
        (1, 9),
        (2, 1),
    ]
    until_noon_df = search.search_events(events_df, "shard", end=at("12:00"))
    assert collect_rows(until_noon_df, "record_id") == [(2,), (1,)]
    assert search.search_events(events_df, "?!").isEmpty()


def test_search_with_saved_index_matches_event_search(spark, datasets, tmp_path):
    data_dir = datasets["awkward"]
    jobs.search_index_build(spark, data_dir, output_dir=str(tmp_path))
    index_df = spark.read.parquet(str(tmp_path / "postings"))
    requests_df = read_table(spark, data_dir, "dashboard_requests")
    result_df = search.serve_searches(
        requests_df, valid(read_events(spark, data_dir)), index_df
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        jobs.event_search(spark, data_dir)
    )


def test_get_user_sessions_sorts_by_id_and_excludes_expired():
    write_times = {
        "s-3": NOW,
        "s-1": at("00:00:01", days=-89),
        "s-2": at("00:00", days=-89),
    }
    rows = [
        {"user_id": "u-1", "session_id": key, "written_at": write_times[key]}
        for key in write_times
    ]
    sessions_df = make_df(SESSION_STORE, [*rows, {**rows[0], "user_id": "U-1"}])
    result_df = sessions.get_user_sessions(sessions_df, "u-1", NOW)
    assert collect_rows(result_df, "session_id") == [("s-1",), ("s-3",)]
