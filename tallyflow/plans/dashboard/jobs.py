"""Jobs that serve dashboard requests and compute dashboard data.

When `log_dir` or `archive_dir` is set, a job reads the streaming output there instead of its table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.times import utc_date
from tallyflow.operators import codec, frames, live, requests, rollups, search, series
from tallyflow.operators.selection import valid
from tallyflow.operators.sessions import serve_drilldowns
from tallyflow.operators.versions import get_latest_versions, with_series_key
from tallyflow.plans.common import AS_OF, output_folder
from tallyflow.schemas import METRIC_KEY, PAGEVIEW, SNAPSHOTS
from tallyflow.sources.parquet import (
    latest_successful_output,
    next_attempt_path,
    read_repartitioned,
    read_table,
    write_folder,
    write_partitioned,
)
from tallyflow.sources.scratch import materialize, releases_scratch
from tallyflow.sources.storage import Folder
from tallyflow.sources.streamed import events_from, read_metrics_log


def hourly_pageviews(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Compute hourly page views for the last 24 hours from raw messages in a single query plan."""
    events = codec.accepted_events(
        read_repartitioned(spark, data_dir, "topic_messages")
    )
    return series.timeseries(
        rollups.window_metrics(events), event_type=PAGEVIEW, now=now
    )


@releases_scratch
def messages_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Build the dashboard's default view from raw messages in batch mode.

    Writes invalid `topic_messages` to `rejected/` and metrics for the valid ones to
    `metrics_5min/`. Returns three panels from those metrics for the 24 hours up to `now`: events
    per hour, page views per hour, and the top ten regions by event count.
    """
    folder = output_folder(spark, output_dir, "messages_to_dashboard")
    reject_cols = ("message_id", "reject_reason", "raw")
    messages = codec.decode_with_raw_rejects(
        read_repartitioned(spark, data_dir, "topic_messages")
    )
    decoded = materialize(messages.select(*reject_cols, *rollups.METRIC_INPUTS))
    write_folder(
        decoded.dropna(subset="reject_reason").select(*reject_cols),
        folder.path_of("rejected"),
    )
    metrics = rollups.with_write_timestamp(rollups.window_metrics(valid(decoded)))
    with_date = metrics.withColumn("window_date", utc_date("window_start"))
    written = write_partitioned(
        with_date, folder.path_of("metrics_5min"), "window_date", METRIC_KEY
    )
    return series.default_panels(written, now)


def serve_timeseries_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Serve all time series requests in `dashboard_requests` in one pass over `metrics_log`.

    Returns one row per request and bucket. Omitted parameters default to hourly event counts for
    the 24 hours before the request. Invalid requests produce no rows and are logged to `refused/`.
    For a single request, use `series.timeseries`.
    """
    requests_df = _load_and_audit_requests(
        spark, data_dir, "timeseries", output_folder(spark, output_dir, "timeseries")
    )
    return requests.answer_timeseries(
        requests_df, get_latest_versions(read_metrics_log(spark, data_dir, log_dir))
    )


def serve_top_n_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Serve all top-N requests in `dashboard_requests` in one pass over `metrics_log`.

    Returns one row per request and rank. Omitted parameters default to the top ten regions by event
    count in the hour before the request. Invalid requests produce no rows and are logged to
    `refused/`. For a single request, use `series.top_n`.
    """
    requests_df = _load_and_audit_requests(
        spark, data_dir, "top_n", output_folder(spark, output_dir, "top_n")
    )
    return requests.answer_top_n(
        requests_df, get_latest_versions(read_metrics_log(spark, data_dir, log_dir))
    )


def serve_snapshot_requests(
    spark: SparkSession, data_dir: str, *, log_dir: str | None = None
) -> DataFrame:
    """Return point-in-time `current_stats` for each snapshot request.

    Uses only the versions present in `metrics_log` at request time.
    """
    requests_df = read_table(spark, data_dir, "dashboard_requests")
    return live.serve_snapshots(requests_df, read_metrics_log(spark, data_dir, log_dir))


def refused_requests(
    spark: SparkSession, data_dir: str, *, log_dir: str | None = None
) -> DataFrame:
    """Report why requests returned no results.

    Returns one row per request and offending parameter. The reason is 'not_allowed' for a value the
    endpoint rejects, 'not_found' for a user or series missing from `session_store` or
    `metrics_log`, or 'matches_nothing' for a reversed range or a search with no terms.
    """
    requests_df = read_table(spark, data_dir, "dashboard_requests")
    log = with_series_key(read_metrics_log(spark, data_dir, log_dir))
    unmatched = requests.find_unmatched_filters(
        requests_df, log, read_table(spark, data_dir, "session_store")
    )
    unsatisfiable = requests.find_unsatisfiable_requests(requests_df)
    return (
        requests.find_invalid_parameters(requests_df)
        .withColumn("reason", F.lit("not_allowed"))
        .unionByName(unmatched.withColumn("reason", F.lit("not_found")))
        .unionByName(unsatisfiable.withColumn("reason", F.lit("matches_nothing")))
    )


def user_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the sessions of each user requested in `dashboard_requests`.

    Returns one row per request and session in `session_store` that had not expired at request time,
    numbered in session ID order. Results are never truncated.
    """
    requests_df = read_table(spark, data_dir, "dashboard_requests")
    return serve_drilldowns(requests_df, read_table(spark, data_dir, "session_store"))


def event_search(
    spark: SparkSession,
    data_dir: str,
    *,
    index_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Return the latest matching events for each keyword search in `dashboard_requests`.

    An event matches if it passes the request's filters and every term appears in its page, item or
    message (case-insensitive). `index_dir` optionally points to the `postings/` written by
    `search_index_build` for the same `stored_events`.
    """
    requests_df = read_table(spark, data_dir, "dashboard_requests")
    events = valid(events_from(spark, data_dir, archive_dir))
    index = (
        spark.read.parquet(latest_successful_output(spark, index_dir))
        if index_dir
        else None
    )
    return search.serve_searches(requests_df, events, index)


def search_index_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Build an inverted index of events so that searches avoid scanning all event text.

    Writes `postings/` with one row per word and valid record in `stored_events`, partitioned by
    event date and sorted by word. Returns the counts and latest record per date and word.
    """
    folder = output_folder(spark, output_dir, "search_index_build")
    postings = search.postings(valid(events_from(spark, data_dir, archive_dir)))
    sort_cols = ["word", "record_id"]
    index = write_partitioned(
        postings, folder.path_of("postings"), "event_date", sort_cols
    )
    return search.index_summary(index)


def timeseries_sum(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Precompute hourly event counts and revenue per series for the 24 hours up to `now`.

    Reads `metrics_log`. Gaps between a series' first and last hour are filled with 0.
    """
    return series.summed_series(
        series.range_scan(_read_current_metrics(spark, data_dir), now=now)
    )


def timeseries_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the daily mean view duration and purchase amount per series.

    Reads `metrics_log`. `mean_value` weights windows equally, as charts do. `weighted_value`
    weights them by event count so that a low-volume window cannot skew the daily mean.
    """
    return series.averaged_series(_read_current_metrics(spark, data_dir))


def top_n_sum(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return the top ten regions by event count for the 24 hours up to `now`."""
    return series.top_n(
        _read_current_metrics(spark, data_dir), "event_count", lookback="24h", now=now
    )


def top_n_avg(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return the top ten regions by mean purchase amount for the 24 hours up to `now`."""
    metrics = _read_current_metrics(spark, data_dir)
    return series.top_n(metrics, "avg_amount_usd", lookback="24h", now=now)


def daily_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the daily top ten for each dimension and metric.

    Reads `metrics_log`. Returns one row per date, dimension, metric and rank, with ties broken by
    name.
    """
    return series.leaderboards(_read_current_metrics(spark, data_dir))


def metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly trends per series to help identify anomalies.

    Returns one row per series and hour in `metrics_log` with the event count, rolling 24-hour
    total, running total since midnight, and change from the same hour of the previous day.
    """
    return series.trends(_read_current_metrics(spark, data_dir))


def current_stats(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return each event type's count for the last ten minutes and its latest metric rows.

    Reads `metrics_log` and returns up to five rows for each of up to ten event types.
    `live.nested_stats` returns the same data as one row per type.
    """
    return live.current_stats(_read_current_metrics(spark, data_dir), now)


def live_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Compute the dashboard KPIs as of `now`.

    Returns one row from `metrics_log` with event counts by type and the error rate for the last ten
    minutes, and the revenue of the five latest purchase rows. Writes it to `snapshot/` as the JSON
    payload sent to dashboards.
    """
    folder = output_folder(spark, output_dir, "live_snapshot")
    snapshot = materialize(live.snapshot(_read_current_metrics(spark, data_dir), now))
    live.snapshot_payload(snapshot).write.json(
        next_attempt_path(spark, folder.path_of("snapshot"))
    )
    return snapshot.select(*SNAPSHOTS.names)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct historical KPIs to show what dashboards displayed during an incident.

    Returns one `live_snapshot` per minute with writes to `metrics_log`. Later corrections are
    excluded.
    """
    return live.build_snapshot_history(read_table(spark, data_dir, "metrics_log"))


def error_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate and severity band for each window.

    Returns one row per window start in `metrics_log`. The band is 'warning' at an error rate of 5%
    or more and 'critical' at 10% or more.
    """
    return live.window_error_rates(_read_current_metrics(spark, data_dir))


def live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the live chart of each open dashboard from the frames it received.

    Returns one row for each of a connection's last 60 snapshots in `live_frames`, oldest first.
    """
    return frames.build_chart_history(
        read_repartitioned(spark, data_dir, "live_frames")
    )


def live_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise live feed health to detect stalled connections and malformed frames.

    Returns one row per connection in `live_frames` with counts of snapshots, heartbeats, malformed
    and empty frames, and waits of 1.5 seconds or more for a snapshot.
    """
    return frames.summarize_feed_health(
        read_repartitioned(spark, data_dir, "live_frames")
    )


def _read_current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_versions(read_table(spark, data_dir, "metrics_log"))


def _load_and_audit_requests(
    spark: SparkSession, data_dir: str, endpoint: str, folder: Folder
) -> DataFrame:
    """Return all requests to `endpoint` and write their invalid parameters to `refused/`."""
    requests_df = read_table(spark, data_dir, "dashboard_requests").where(
        F.col("endpoint") == endpoint
    )
    write_folder(
        requests.find_invalid_parameters(requests_df), folder.path_of("refused")
    )
    return requests_df
