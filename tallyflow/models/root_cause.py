"""Rank an outage's likely root causes by the current and historical order of service failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.measures import row_count
from tallyflow.functions.times import MINUTE, floor_div, slot, time_bucket_start
from tallyflow.operators.ordered import with_row_number
from tallyflow.operators.reliability import timeline_window, service_errors
from tallyflow.sources.scratch import materialize

WINDOW_MINUTES = 10

# A surge requires a minimum error count in a window and this margin over the service's baseline.
MIN_ERRORS = 4
SURGE_FACTOR = 2
SURGE_DEVIATIONS = 3

# A service's onset is the time by which this fraction of its errors in the outage has occurred.
ONSET_SHARE = 0.1

# Weights of a candidate's score: historical lead rate, lead in this outage and share of errors.
LEAD_HISTORY_WEIGHT = 0.45
LEAD_WEIGHT = 0.35
VOLUME_WEIGHT = 0.2


def detect_outage_onsets(events: DataFrame) -> DataFrame:
    """Return the error count and onset time for each outage and service that surged in it.

    An outage is a run of consecutive windows in which any service surges, padded by one window at
    each end. All steps after the first aggregation use per-service minute counts, not raw errors.
    """
    window = F.col("window")
    minute_counts = materialize(
        service_errors(events)
        .groupBy("service", slot("event_ts", MINUTE).alias("minute"))
        .agg(
            row_count().alias("errors"),
            F.min("event_ts").alias("first_error"),
            slot(F.min("ingest_ts"), WINDOW_MINUTES * MINUTE).alias("arrival_window"),
        )
        .withColumn("window", floor_div(F.col("minute"), WINDOW_MINUTES))
    )
    surges = materialize(_detect_surges(minute_counts))
    padded_windows = surges.select(
        F.explode(F.sequence(window - 1, window + 1)).alias("window")
    ).distinct()
    island_window = Window.partitionBy(window - F.col("position"))
    outages = with_row_number(padded_windows, timeline_window()).select(
        window,
        time_bucket_start(
            F.min(window).over(island_window), WINDOW_MINUTES * MINUTE
        ).alias("outage_start"),
        time_bucket_start(
            F.max(window).over(island_window) + 1, WINDOW_MINUTES * MINUTE
        ).alias("outage_end"),
    )
    outage_service_key = ["outage_start", "outage_end", "service"]
    service_window = Window.partitionBy(*outage_service_key)
    cumulative_share = F.sum("errors").over(service_window.orderBy("minute")) / F.sum(
        "errors"
    ).over(service_window)
    onset = F.min(F.when(F.col("share_so_far") >= ONSET_SHARE, F.col("first_error")))
    return (
        minute_counts.join(outages, "window")
        .join(surges.withColumn("surged", F.lit(True)), ["window", "service"], "left")
        .withColumn("share_so_far", cumulative_share)
        .groupBy(*outage_service_key)
        .agg(
            F.sum("errors").alias("error_count"),
            onset.alias("onset"),
            F.bool_or("surged").alias("surged"),
        )
        .where("surged")
        .drop("surged")
    )


def learn_lead_lag(onsets: DataFrame) -> DataFrame:
    """Compute how often and by how long `service` failed before `other` in shared outages."""
    lead_seconds = F.col("lead_seconds")
    # Ties count as half. Laplace smoothing prevents a single outage from dominating the estimate.
    lead_share = (F.sum((F.signum(lead_seconds) + 1) / 2) + 1) / (row_count() + 2)
    return (
        _cofailing_service_pairs(onsets)
        .groupBy("service", "other")
        .agg(
            row_count().alias("outages"),
            lead_share.alias("lead_share"),
            F.percentile_approx(lead_seconds, 0.5).alias("median_lead_seconds"),
        )
    )


def rank_root_causes(onsets: DataFrame, lead_lag: DataFrame) -> DataFrame:
    """Rank each outage's surging services by `score`; position 1 is the most likely root cause."""
    lead_history = (
        _cofailing_service_pairs(onsets)
        .join(lead_lag, ["service", "other"])
        .groupBy("outage_start", "service")
        .agg(
            F.avg("lead_share").alias("usual_lead_share"),
            F.avg("median_lead_seconds").alias("usual_lead_seconds"),
        )
    )
    outage_window = Window.partitionBy("outage_start")
    lag_seconds = (
        F.unix_micros("onset") - F.unix_micros(F.min("onset").over(outage_window))
    ) / 1e6
    score = (
        LEAD_HISTORY_WEIGHT * F.coalesce("usual_lead_share", F.lit(1.0))
        + LEAD_WEIGHT * F.exp(-F.col("lag_seconds") / (WINDOW_MINUTES * 60))
        + VOLUME_WEIGHT
        * F.col("error_count")
        / F.sum("error_count").over(outage_window)
    )
    return (
        onsets.join(lead_history, ["outage_start", "service"], "left")
        .withColumn("lag_seconds", lag_seconds)
        .withColumn("score", score)
        .select(
            "outage_start",
            "outage_end",
            F.row_number()
            .over(outage_window.orderBy(F.desc("score"), "service"))
            .alias("position"),
            "service",
            "score",
            "error_count",
            "onset",
            "lag_seconds",
            "usual_lead_share",
            "usual_lead_seconds",
        )
    )


def _detect_surges(minute_counts: DataFrame) -> DataFrame:
    """Return the (service, window) pairs whose error count is far above the service's average."""
    num_windows = minute_counts.agg(
        F.max("arrival_window") - F.min("arrival_window") + 1
    ).scalar()
    baseline = F.col("all_errors") / num_windows
    threshold = baseline * SURGE_FACTOR + F.sqrt(baseline) * SURGE_DEVIATIONS
    return (
        minute_counts.groupBy("service", "window")
        .agg(F.sum("errors").alias("errors"))
        .withColumn("all_errors", F.sum("errors").over(Window.partitionBy("service")))
        .where(F.col("errors") >= F.greatest(threshold, F.lit(MIN_ERRORS)))
        .select("service", "window")
    )


def _cofailing_service_pairs(onsets: DataFrame) -> DataFrame:
    """Return all pairs of services that surged in the same outage, in both directions.

    The self-join is cheap because there are few services.
    """
    other_onsets = onsets.select(
        "outage_start",
        F.col("service").alias("other"),
        F.col("onset").alias("other_onset"),
    )
    lead_seconds = (F.unix_micros("other_onset") - F.unix_micros("onset")) / 1e6
    return (
        onsets.join(other_onsets, "outage_start")
        .where(F.col("service") != F.col("other"))
        .select("outage_start", "service", "other", lead_seconds.alias("lead_seconds"))
    )
