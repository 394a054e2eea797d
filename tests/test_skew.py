"""Tests that skew handling splits hot keys evenly without changing results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.ordered import with_row_number
from tallyflow.operators.skew import HOT_KEY_MIN_ROWS, SplitWindow, semi_join
from tallyflow.plans.catalog import get_all_jobs
from tallyflow.plans.expected import expected_sql
from tests.builders import (
    make_df_from_ddl,
    collect_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.comparison import assert_same_table, run_sql

ROW_COUNT = 90_000


def skewed_traffic(spark):
    """Return a DataFrame in which a third of the rows share one key and one timestamp."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(ROW_COUNT).select(
        "id",
        F.when(is_hot, -1).otherwise(F.col("id") % 1000).alias("key"),
        F.timestamp_seconds(F.when(is_hot, 5).otherwise(F.col("id"))).alias("time"),
    )


def test_splits_only_hot_key_into_even_chunks_despite_tied_timestamps(spark):
    df = skewed_traffic(spark)
    chunked_df = df.withColumn(
        "chunk", SplitWindow.sampled(df, ["key"], ["time", "id"]).chunk
    )
    assert collect_sorted_rows(
        chunked_df.where("key >= 0").select("chunk").distinct()
    ) == [(None,)]
    chunk_ids = [
        chunk_id
        for _, chunk_id in collect_sorted_rows(
            chunked_df.where("key < 0"), "id", "chunk"
        )
    ]
    assert chunk_ids == sorted(chunk_ids)
    assert max(Counter(chunk_ids).values()) < ROW_COUNT / 20


def test_uniform_keys_and_small_tables_are_not_split(spark):
    for df in (
        skewed_traffic(spark).where("key >= 0"),
        skewed_traffic(spark).where("id < 900"),
    ):
        assert SplitWindow.sampled(df, ["key"], ["time"]).chunk is None


def test_key_with_small_row_share_is_split_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "6000")
    session.conf.set(HOT_KEY_MIN_ROWS, "200")
    key = F.when(F.col("id") % 10_000 == 0, -1).otherwise(F.col("id")).alias("key")
    df = session.range(6_000_000, numPartitions=4).select("id", key)
    chunk_col = SplitWindow.sampled(df, ["key"], ["id"]).chunk
    assert collect_sorted_rows(df.where(chunk_col.isNotNull()), "key") == [(-1,)] * 600


def test_identical_rows_are_deduplicated_before_shuffle(spark):
    df = skewed_traffic(spark).drop("id")
    plan = get_physical_plan(SplitWindow.sampled(df, ["key"], ["time"]).distinct(df))
    assert plan.rindex("HashAggregate") > plan.rindex("Exchange")


def test_hot_key_is_split_when_input_is_already_partitioned_by_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = skewed_traffic(session).repartition(8, "key")
    numbered_df = with_row_number(df, SplitWindow.sampled(df, ["key"], ["id"]))
    hot_rows = collect_rows(
        numbered_df.withColumn("task", F.spark_partition_id()).where("key < 0")
    )
    assert all(
        row_number == row_id // 3 + 1 for row_id, _, _, row_number, _ in hot_rows
    )
    assert len({partition_id for *_, partition_id in hot_rows}) > 3


def test_ids_with_long_common_prefix_are_split_in_order(splitting_small_keys):
    ids_df = make_df_from_ddl(
        "id string", *((f's-long-"common"-prefix-é{n}',) for n in range(4000))
    )
    chunk_col = SplitWindow.sampled(ids_df, [], ["id"]).chunk
    chunk_ids = [
        chunk_id for _, chunk_id in collect_sorted_rows(ids_df.select("id", chunk_col))
    ]
    assert chunk_ids == sorted(chunk_ids)
    assert max(Counter(chunk_ids).values()) < 200


def test_semi_join_allows_aqe_skew_join_optimization(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = skewed_traffic(session)
    matched_df = semi_join(df, df.where("id < 3").select("key"))
    assert len(collect_rows(matched_df)) == df.where("key IN (-1, 1, 2)").count()
    assert "skew=true" in get_physical_plan(matched_df)


@pytest.mark.parametrize(
    "job",
    [
        "conversion_funnel",
        "frequent_page_sequences",
        "live_feed_health",
        "metric_series_gaps",
        "page_transitions",
        "pageview_region_fill",
        "purchase_attribution",
        "stream_checkout_outcomes",
        "user_drilldown",
    ],
)
def test_key_splitting_preserves_job_results(
    spark, datasets, splitting_small_keys, job
):
    data_dir = datasets["awkward"]
    assert_same_table(
        get_all_jobs()[job](spark, data_dir).toArrow(),
        run_sql(data_dir, expected_sql()[job]),
    )
