"""Audience metrics: active users, retention, burst rates, identity stitching and regional views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type
from tallyflow.functions.measures import or_zero, row_count, sum_or_zero
from tallyflow.functions.times import MINUTE, floor_div, to_micros, week_start, utc_date
from tallyflow.operators.components import connected_components
from tallyflow.operators.ordered import (
    MergeableAggregate,
    as_of_join,
    with_group_aggregates,
)
from tallyflow.operators.ranking import first_per_group
from tallyflow.operators.selection import pageviews, purchases, filter_user_activity
from tallyflow.operators.skew import SplitWindow
from tallyflow.schemas import PURCHASE, UNKNOWN
from tallyflow.sources.scratch import materialize

ACTIVITY_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}


def active_user_counts(events: DataFrame) -> DataFrame:
    """Return exact 1-, 7- and 28-day active user counts and new users for each day with activity.

    On any date, each user is counted only under their most recent active day. This turns three
    sliding-window distinct counts into plain sums over a table that grows only with the day count.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS.values())
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = F.date_diff(F.lead("day").over(user_window), "day")
    activity_intervals = (
        filter_user_activity(events)
        .select("user_id", utc_date("event_ts").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(days_until_next, F.lit(max_window_days)).alias("days_as_latest"),
            F.lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "days_as_latest", "is_new")
        .agg(row_count().alias("users"))
    )
    age, user_count = F.col("age"), F.col("users")
    window_counts = {
        name: F.when(age < days, user_count)
        for name, days in ACTIVITY_WINDOW_DAYS.items()
    }
    return (
        activity_intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_as_latest") - 1))
        )
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            *(sum_or_zero(count).alias(name) for name, count in window_counts.items()),
            sum_or_zero(F.when((age == 0) & F.col("is_new"), user_count)).alias(
                "new_users"
            ),
        )
        .where(F.col("daily_users") > 0)
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention for cohorts based on first active week."""
    user_weeks = (
        filter_user_activity(events)
        .groupBy("user_id", week_start(utc_date("event_ts")).alias("week"))
        .agg(F.bool_or(is_event_type(PURCHASE)).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_number = (F.date_diff("week", "cohort_week") / 7).cast("int")
    # Every member is active in week 0, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", week_number.alias("week_number"))
        .agg(
            row_count().alias("active_users"),
            F.count_if("bought").alias("buying_users"),
        )
        .select(
            "cohort_week",
            "week_number",
            cohort_size.alias("cohort_size"),
            "active_users",
            "buying_users",
            (F.col("active_users") / cohort_size).alias("retention"),
        )
    )


def burst_rates(events: DataFrame, window_duration: timedelta = MINUTE) -> DataFrame:
    """Return each user's peak event count in a sliding window and when that peak first occurred.

    Events are pre-aggregated by timestamp. Each user's timeline is then split into chunks of ten
    times `window_duration`, so timestamp resolution bounds the rows per chunk. Each chunk overlaps
    the next by one window. A window's count is the difference of two running sums, which takes
    linear time regardless of burst density.
    """
    window_micros = to_micros(window_duration)
    chunk_micros = to_micros(10 * window_duration)
    event_micros = F.col("time")
    primary_chunk = floor_div(event_micros, chunk_micros)
    chunk_ids = F.array_distinct(
        F.array(primary_chunk, floor_div(event_micros - window_micros, chunk_micros))
    )
    chunk_window = Window.partitionBy("user_id", "chunk").orderBy(event_micros)
    count_before_end = F.sum("events").over(
        chunk_window.rangeBetween(Window.unboundedPreceding, window_micros - 1)
    )
    count_before_start = F.sum("events").over(
        chunk_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    peak = F.max(F.struct("in_span", (-event_micros).alias("negated_time")))
    return (
        filter_user_activity(events)
        .groupBy("user_id", F.unix_micros("event_ts").alias("time"))
        .agg(F.count_distinct("record_id").alias("events"))
        .withColumn("chunk", F.explode(chunk_ids))
        .withColumn("in_span", count_before_end - or_zero(count_before_start))
        .where(F.col("chunk") == primary_chunk)
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            peak["in_span"].alias("peak_count"),
            F.timestamp_micros(-peak["negated_time"]).alias("peak_start"),
        )
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Assign one `visitor_id` to all users connected through shared sessions.

    Each user is linked only to the session's minimum `user_id`, which avoids all-pairs edges.
    """
    user_id = F.col("user_id")
    session_id = F.col("session_id")
    user_sessions = materialize(
        filter_user_activity(events)
        .where(user_id.startswith("u-"))
        .select(
            user_id, F.when(session_id.startswith("s-"), session_id).alias("session_id")
        )
        .distinct()
    )
    edges = with_group_aggregates(
        user_sessions.dropna(),
        ["session_id"],
        ["user_id"],
        least=MergeableAggregate(F.min, user_id),
    ).select(user_id, "least")
    components = connected_components(edges)
    visitors = with_group_aggregates(
        components, ["component"], ["node"], members=MergeableAggregate(F.sum, F.lit(1))
    )
    return (
        user_sessions.select(user_id)
        .distinct()
        .join(visitors.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            user_id,
            F.coalesce("component", user_id).alias("visitor_id"),
            F.coalesce("members", F.lit(1)).alias("visitor_size"),
        )
    )


def views_by_filled_region(events: DataFrame) -> DataFrame:
    """Aggregate daily page views by region, filling nulls from the user's latest prior purchase."""
    views = pageviews(events)
    is_fillable = F.col("region").isNull() & F.col("user_id").isNotNull()
    aggregations = [
        row_count().alias("views"),
        F.sum("duration_ms").alias("duration_sum"),
        F.count("duration_ms").alias("durations"),
    ]
    event_date = utc_date("event_ts").alias("event_date")
    passthrough_views = (
        views.where(~is_fillable).groupBy(event_date, "region").agg(*aggregations)
    )
    user_time_key = ["user_id", "event_ts"]
    purchase_regions = purchases(events, "user_id", "region").select(
        *user_time_key, "record_id", "region"
    )
    enriched_views = as_of_join(
        views.where(is_fillable).groupBy(*user_time_key).agg(*aggregations),
        first_per_group(purchase_regions, user_time_key, [F.desc("record_id")]),
        SplitWindow.sampled(filter_user_activity(events), ["user_id"], ["event_ts"]),
    ).withColumn("event_date", event_date)
    region_source = (
        F.when(F.col("region").isNotNull(), "own")
        .when(F.col("latest").isNotNull(), "purchase")
        .otherwise("none")
    )
    region = F.coalesce("region", "latest.region", F.lit(UNKNOWN))
    return (
        passthrough_views.unionByName(enriched_views, allowMissingColumns=True)
        .groupBy(
            "event_date", region.alias("region"), region_source.alias("region_source")
        )
        .agg(
            F.sum("views").alias("view_count"),
            F.try_divide(F.sum("duration_sum"), F.sum("durations")).alias(
                "avg_duration_ms"
            ),
        )
    )
