"""Physical plan tests that guard against unnecessary scans and shuffles."""

from __future__ import annotations

import re

from tallyflow.operators import navigation, search, series
from tallyflow.plans.dashboard import jobs as dashboard
from tallyflow.plans.ingest import jobs as ingest
from tallyflow.plans.metrics import jobs as metrics
from tallyflow.schemas import DASHBOARD_REQUESTS
from tallyflow.sources import stores
from tallyflow.sources.parquet import read_events
from tests.builders import (
    NOW,
    at,
    make_df,
    collect_rows,
    metric,
    make_metrics_df,
    get_physical_plan,
)


def columns_read(plan):
    return set(
        re.findall(r"(\w+):\w", re.search(r"ReadSchema: struct<(.*)>", plan).group(1))
    )


def pushed_filters(plan):
    return re.search(r"PushedFilters: (.*), ReadSchema", plan).group(1)


def test_metrics_for_all_types_use_one_pruned_scan_and_one_shuffle(spark, datasets):
    plan = get_physical_plan(metrics.metrics_5min(spark, datasets["sf0.001"]))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_count" in plan and "In(event_type" in pushed_filters(plan)
    assert columns_read(plan).isdisjoint({"page", "message", "user_id", "session_id"})


def test_top_n_pushes_down_filter_and_drops_old_versions_before_shuffle(
    spark, datasets
):
    plan = get_physical_plan(dashboard.top_n_sum(spark, datasets["sf0.001"]))
    assert "GreaterThanOrEqual(window_start" in pushed_filters(plan)
    assert "avg_amount_usd" not in columns_read(plan)
    assert (
        re.search(r"WindowGroupLimit.*Partial", plan)
        and "TakeOrderedAndProject" in plan
    )


def test_filters_on_decoded_fields_do_not_reparse_payload(spark, datasets):
    plan = get_physical_plan(ingest.rejected_events(spark, datasets["sf0.001"]))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "Python" not in plan


def test_lateness_percentiles_scan_topic_once(spark, datasets):
    lateness_df = ingest.event_lateness_profile(spark, datasets["sf0.001"])
    assert collect_rows(lateness_df)
    final_plan = get_physical_plan(lateness_df).split("Initial Plan")[0]
    assert sum("from_json" in line for line in final_plan.splitlines()) == 1


def test_pageview_deduplication_and_lag_share_one_shuffle_without_skew(spark, datasets):
    views = navigation.pageviews_with_previous(read_events(spark, datasets["sf0.001"]))
    assert get_physical_plan(views).count("Exchange") == 1


def test_timeseries_prunes_date_partitions(spark, tmp_path):
    table = stores.metrics_table(spark, str(tmp_path)).create()
    for count in (1, 2):
        table.upsert(
            make_metrics_df(metric("12:00", count), metric(at("12:00", days=-9), count))
        )
    for file in tmp_path.glob("window_date=2026-09-20/*/*.parquet"):
        file.write_text("made unreadable for this test")
    assert collect_rows(series.timeseries(table.read(), now=NOW)) == [
        (at("12:00"), 2.0)
    ]


def test_search_scans_events_once_and_shuffles_only_top_hits(spark, datasets):
    plan = get_physical_plan(dashboard.event_search(spark, datasets["sf0.01"]))
    assert plan.count("stored_events.parquet") == 1
    pre_shuffle_plan = plan.rpartition("Exchange hashpartitioning")[2]
    assert re.search(r"WindowGroupLimit.*Partial", pre_shuffle_plan)
    assert (
        "array_except" in pre_shuffle_plan
        and "stored_events.parquet" in pre_shuffle_plan
    )


def test_search_with_time_range_prunes_index_partitions(spark, datasets, tmp_path):
    dashboard.search_index_build(spark, datasets["sf0.001"], output_dir=str(tmp_path))
    index = spark.read.parquet(str(tmp_path / "postings"))
    time_range = {
        "range_start": at("00:00", days=-9),
        "range_end": at("00:00", days=-7),
    }
    request = {
        "request_id": 1,
        "endpoint": "search",
        "search_text": "products",
        **time_range,
    }
    events = read_events(spark, datasets["sf0.001"])
    hits = search.serve_searches(make_df(DASHBOARD_REQUESTS, [request]), events, index)
    plan = get_physical_plan(hits)
    assert re.search(r"PartitionFilters: \[[^]]*>= 2026-09-20[^]]*<= 2026-09-22", plan)
    assert "GreaterThanOrEqual(event_ts" in pushed_filters(plan)
    assert collect_rows(hits)
