"""Bounded-size daily sketches for estimating audience size and overlap without scanning events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.measures import row_count
from tallyflow.functions.times import week_start, utc_date
from tallyflow.operators.selection import pageviews, filter_user_activity

# 2**14 registers or samples give a standard error below 1%, in at most 16 KB (HLL) or 256 KB (theta).
SKETCH_BITS = 14


def page_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact view count and a HyperLogLog sketch of `visitors` per page and day."""
    return (
        pageviews(events, "page", "user_id")
        .groupBy("page", utc_date("event_ts").alias("event_date"))
        .agg(
            row_count().alias("view_count"),
            F.hll_sketch_agg(_user_hash(), SKETCH_BITS).alias("visitors"),
        )
    )


def unique_visitors(sketches: DataFrame) -> DataFrame:
    """Return daily and weekly views and estimated unique visitors per page from `page_sketches`."""
    daily_sketches = sketches.withColumns(
        {"period": F.lit("day"), "period_start": F.col("event_date")}
    )
    weekly_sketches = (
        sketches.groupBy("page", week_start("event_date").alias("period_start"))
        .agg(
            F.sum("view_count").alias("view_count"),
            F.hll_union_agg("visitors").alias("visitors"),
        )
        .withColumn("period", F.lit("week"))
    )
    estimate = F.hll_sketch_estimate("visitors")
    return weekly_sketches.unionByName(daily_sketches.drop("event_date")).select(
        "page", "period", "period_start", "view_count", estimate.alias("approx_users")
    )


def day_sketches(events: DataFrame) -> DataFrame:
    """Build a theta sketch of each day's users. Unlike HyperLogLog, it supports intersection."""
    return (
        filter_user_activity(events)
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(F.theta_sketch_agg(_user_hash(), SKETCH_BITS).alias("audience"))
    )


def audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of days in `day_sketches`.

    The output requires every pair. Pairs are generated from the dates alone, whose cardinality is
    low, and repartitioned across all cores before the sketches are joined.
    """
    calendar = sketches.agg(F.sort_array(F.collect_list("event_date")).alias("dates"))
    later_dates = F.slice("dates", F.col("index") + 2, F.size("dates"))
    pairs = (
        calendar.select("dates", F.posexplode("dates").alias("index", "first_date"))
        .select("first_date", F.explode(later_dates).alias("second_date"))
        .repartition(sketches.sparkSession.sparkContext.defaultParallelism)
    )
    for side in ("first", "second"):
        aliased_sketches = sketches.select(
            F.col("event_date").alias(f"{side}_date"), F.col("audience").alias(side)
        )
        pairs = pairs.join(aliased_sketches, f"{side}_date")
    union_size = F.theta_sketch_estimate(F.theta_union("first", "second", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("first", "second"))
    return pairs.select(
        "first_date",
        "second_date",
        F.date_diff("second_date", "first_date").alias("days_apart"),
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )


def _user_hash() -> Column:
    """Hash `user_id` to a number, because sketches ignore the empty string, which is a valid ID."""
    return F.xxhash64("user_id")
