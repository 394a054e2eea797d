"""Audience analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import audience, concurrency, sketches
from tallyflow.plans.common import output_folder
from tallyflow.sources.parquet import (
    read_events,
    read_table,
    write_folder,
    write_partitioned,
)
from tallyflow.sources.scratch import releases_scratch


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts.

    One row per day with page views or purchases in `stored_events`. Weekly and monthly counts cover
    the 7 and 28 days ending on that day; new users are those first seen that day.
    """
    return audience.active_user_counts(read_events(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent sessions and users over time.

    One row per 5-minute interval with an open session in `session_store` (start and end inclusive):
    open and started sessions, peak sessions and when that peak was first reached, and peak users.
    """
    return concurrency.session_peaks(read_table(spark, data_dir, "session_store"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by weekly cohort.

    One row per week of first activity in `stored_events` and week offset, counting the cohort's
    active users and buyers.
    """
    return audience.cohort_retention(read_events(spark, data_dir))


def user_burst_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's peak event count in a sliding 60-second window, for bot detection.

    One row per user in `stored_events`, with the peak's start time. Replayed records count once.
    """
    return audience.burst_rates(read_events(spark, data_dir))


@releases_scratch
def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user ids that share sessions to a single identity.

    One row per user in `stored_events`, mapped to the smallest id in its connected component.
    Only well-formed ids are used, since a placeholder such as 'guest' would link everyone.
    """
    return audience.stitch_identities(read_events(spark, data_dir))


def pageview_region_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute page views to regions, filling in the region that most of them lack.

    A view in `stored_events` with no region inherits it from the user's latest prior purchase.
    One row per day, region and region source.
    """
    return audience.views_by_filled_region(read_events(spark, data_dir))


def approx_unique_visitors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and weekly visitors per page from mergeable sketches, typically within 1%.

    Writes `page_sketches/`, with one sketch per page and day in `stored_events`. Weekly estimates
    merge the daily sketches without rescanning the events.
    """
    folder = output_folder(spark, output_dir, "approx_unique_visitors")
    daily_sketches = sketches.page_sketches(read_events(spark, data_dir))
    stored_sketches = write_partitioned(
        daily_sketches, folder.path_of("page_sketches"), "event_date", ["page"]
    )
    return sketches.unique_visitors(stored_sketches)


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of users in common for every pair of days.

    Writes `day_sketches/`, with one sketch per day in `stored_events`, and queries only those.
    """
    folder = output_folder(spark, output_dir, "approx_audience_overlap")
    daily_sketches = sketches.day_sketches(read_events(spark, data_dir))
    return sketches.audience_overlap(
        write_folder(daily_sketches, folder.path_of("day_sketches"))
    )
