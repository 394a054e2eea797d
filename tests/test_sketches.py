"""Tests that approximate jobs stay within their documented error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import sketches, topic_audit
from tallyflow.plans.audience import jobs as audience
from tallyflow.plans.ingest import jobs as ingest
from tests.builders import collect_rows
from tests.comparison import query_rows

all_datasets = pytest.mark.parametrize("dataset", ["sf0.1", "awkward", "empty"])


@all_datasets
def test_unique_visitors(spark, datasets, dataset):
    exact = query_rows(
        datasets[dataset],
        """SELECT page, period, date_trunc(period, event_date)::DATE, count(*),
                  count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'week']) AS period FROM user_records)
           WHERE event_type = 'pageview' AND page IS NOT NULL
           GROUP BY ALL""",
    )
    estimates = {
        r[:4]: r[4]
        for r in collect_rows(audience.approx_unique_visitors(spark, datasets[dataset]))
    }
    assert estimates.keys() == {row[:4] for row in exact}
    assert all(abs(estimates[row[:4]] - row[4]) <= 0.05 * row[4] for row in exact)


@all_datasets
def test_audience_overlap(spark, datasets, dataset):
    query = "SELECT event_date, list(user_id) FROM user_records GROUP BY ALL"
    users_by_day = {
        day: set(users) for day, users in query_rows(datasets[dataset], query)
    }
    estimates = collect_rows(audience.approx_audience_overlap(spark, datasets[dataset]))
    assert sorted(row[:2] for row in estimates) == sorted(
        (a, b) for a in users_by_day for b in users_by_day if a < b
    )
    for day_a, day_b, days_apart, approx_union, approx_overlap in estimates:
        exact_union = len(users_by_day[day_a] | users_by_day[day_b])
        assert days_apart == (day_b - day_a).days
        assert abs(approx_union - exact_union) <= 0.05 * exact_union
        assert (
            abs(approx_overlap - len(users_by_day[day_a] & users_by_day[day_b]))
            <= 0.05 * exact_union
        )


@all_datasets
def test_hot_keys(spark, datasets, dataset):
    exact = query_rows(
        datasets[dataset],
        """SELECT ingest_ts::DATE AS day, msg_key, count(*),
                  (sum(count(*)) OVER (PARTITION BY day))::BIGINT
           FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY day, msg_key""",
    )
    hot_keys = {
        row[:2]: row[2:]
        for row in collect_rows(ingest.approx_hot_keys(spark, datasets[dataset]))
    }
    assert hot_keys.keys() <= {row[:2] for row in exact}
    for day, key, count, total in exact:
        if (day, key) in hot_keys:
            estimate, day_count = hot_keys[day, key]
            assert count >= 0.005 * total
            assert abs(estimate - count) <= 0.005 * total and day_count == total
        else:
            assert count < 0.01 * total


def test_saturated_sketches_stay_small_and_accurate(spark):
    user_id = F.col("id") % 200_000 + F.col("id") / 2
    is_second_day = F.col("id") % 2
    events = spark.range(600_000).select(
        F.lit("pageview").alias("event_type"),
        F.lit("/").alias("page"),
        F.timestamp_seconds(is_second_day * 86_400).alias("event_ts"),
        user_id.cast("long").cast("string").alias("user_id"),
    )
    active_days_df = events.groupBy("user_id").agg(
        F.count_distinct("event_ts").alias("days")
    )
    exact_union, exact_overlap = active_days_df.agg(
        F.count("days"), F.count_if(F.col("days") == 2)
    ).first()

    day_sketches = sketches.day_sketches(events)
    page_sketches = sketches.page_sketches(events)
    [(approx_union, approx_overlap)] = collect_rows(
        sketches.audience_overlap(day_sketches), "approx_either", "approx_both"
    )
    assert (approx_union, approx_overlap) == pytest.approx(
        (exact_union, exact_overlap), abs=0.03 * exact_union
    )
    weekly_users = (
        sketches.unique_visitors(page_sketches)
        .where("period = 'week'")
        .first()
        .approx_users
    )
    assert weekly_users == pytest.approx(exact_union, rel=0.03)
    assert day_sketches.agg(F.max(F.length("audience"))).first()[0] < 300_000
    assert page_sketches.agg(F.max(F.length("visitors"))).first()[0] < 17_000


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 10, "hot")
        .when(bucket < 14, "warm")
        .otherwise(F.col("id").cast("string"))
    )
    messages = spark.range(400_000).select(
        key.cast("binary").alias("msg_key"),
        F.timestamp_seconds(F.lit(0)).alias("ingest_ts"),
    )
    [(hot_key, estimate)] = collect_rows(
        topic_audit.find_hot_keys(messages), "msg_key", "approx_count"
    )
    assert hot_key == b"hot" and estimate == pytest.approx(4000, abs=400)
