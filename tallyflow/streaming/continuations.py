"""Streaming outputs that combine the topic with historical data or repaired dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.codec import accepted_events
from tallyflow.operators.rollups import (
    FIVE_MINUTES,
    totals_to_metrics,
    with_write_timestamp,
    roll_up_totals,
    window_totals,
    with_means,
)
from tallyflow.operators.selection import valid
from tallyflow.schemas import LONG, METRIC_KEY, METRICS, STREAM, struct_of
from tallyflow.sources.tables import Batch, Table
from tallyflow.streaming.aggregator import log_sink
from tallyflow.streaming.runtime import Output, Sink, table_sink

RECOVERED_METRICS = struct_of(METRICS, recovered_count=LONG, retimed_count=LONG)


def archive_output(messages: DataFrame, archive: Table) -> Output:
    """Build an output that appends valid events to an archive that also holds historical events."""
    lineage_columns = {"origin": F.lit(STREAM), "source_id": F.col("message_id")}
    events = (
        accepted_events(messages)
        .withColumns(lineage_columns)
        .select(*archive.schema.names)
    )
    return Output("archive", events, "append", [table_sink("archive", archive)])


def cumulative_log_output(
    decoded: DataFrame, history: Table, metrics_log: Table
) -> Output:
    """Build an output that logs each updated window's running totals plus its `history` totals.

    Historical totals stay out of streaming state; each batch reads only the affected date partitions.
    """

    def write_batch(batch_df: DataFrame, batch_id: Batch) -> int:
        history_df = history.read(history.partitions_of(batch_df))
        prior_totals = history_df.join(batch_df, list(METRIC_KEY), "left_semi").select(
            *batch_df.columns
        )
        metrics = totals_to_metrics(
            roll_up_totals(batch_df.union(prior_totals), FIVE_MINUTES)
        )
        return log_sink(metrics_log).write(with_write_timestamp(metrics), batch_id)

    totals = window_totals(valid(decoded), FIVE_MINUTES)
    return Output("metrics_log", totals, "update", [Sink("metrics_log", write_batch)])


def recovered_metrics_output(
    messages: DataFrame, repaired: DataFrame, table: Table
) -> Output:
    """Build an output of 5-minute metrics over both streams, with counts of `repaired` messages."""
    events = accepted_events(messages.unionByName(repaired, allowMissingColumns=True))
    totals = window_totals(
        events,
        FIVE_MINUTES,
        recovered_count=F.count("time_source"),
        retimed_count=F.count_if(F.col("time_source") == "ingest_ts"),
    )
    sinks = [table_sink("metrics_5min", table)]
    return Output(
        "metrics_5min", with_write_timestamp(with_means(totals)), "update", sinks
    )
