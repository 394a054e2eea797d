"""Jobs that analyze system errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.models import error_families, root_cause
from tallyflow.operators import reliability
from tallyflow.plans.common import output_folder
from tallyflow.sources.parquet import read_events, write_folder
from tallyflow.sources.scratch import releases_scratch


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by signature, and report how often and when each signature occurred.

    Errors in `stored_events` share a signature if they have the same service and the same first
    message line, ignoring case, whitespace and numbers.
    """
    return reliability.group_errors_by_signature(read_events(spark, data_dir))


def error_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a service's error count spikes above its rolling baseline.

    Returns one row per service and hour with errors in `stored_events`. A spike has at least five
    errors and is more than three standard deviations above the mean of the previous 24 hours.
    """
    return reliability.detect_hourly_spikes(read_events(spark, data_dir))


def incident_session_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions, and the sessions with a purchase, that overlap each incident.

    An incident is a run of consecutive 5-minute windows in which at least 10% of the valid
    `stored_events` are errors.
    """
    return reliability.incident_impact(read_events(spark, data_dir))


@releases_scratch
def error_message_clusters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster error signatures that differ only in a name or share a stack trace into families.

    Returns one row per error family in `stored_events`, across services. A family is flagged as new
    if it was first seen in the last week of the data. Writes each family's signatures to `members/`.
    """
    folder = output_folder(spark, output_dir, "error_message_clusters")
    members = error_families.cluster_errors(read_events(spark, data_dir))
    return error_families.describe_families(
        write_folder(members, folder.path_of("members"))
    )


@releases_scratch
def incident_root_cause(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank the likely root causes of each outage, based on which services tend to fail first.

    Returns one row per outage in `stored_events` and service whose errors spiked during it;
    position 1 is the most likely cause. Writes failure onset times to `onsets/` and the learned
    lead-lag relationships to `lead_lag/`.
    """
    folder = output_folder(spark, output_dir, "incident_root_cause")
    onsets = root_cause.detect_outage_onsets(read_events(spark, data_dir))
    onsets = write_folder(onsets, folder.path_of("onsets"))
    lead_lag = write_folder(
        root_cause.learn_lead_lag(onsets), folder.path_of("lead_lag")
    )
    return root_cause.rank_root_causes(onsets, lead_lag)
