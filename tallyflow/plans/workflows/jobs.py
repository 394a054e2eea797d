"""Jobs that run a stream over `topic_messages` and then batch-process its output.

Rerunning with the same `output_dir` resumes, even if the topic has grown. History loads only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.operators import (
    codec,
    dead_letters,
    funnels,
    requests,
    rollups,
    search,
    sessions,
)
from tallyflow.operators.ranking import first_per_group
from tallyflow.operators.selection import filter_user_activity, valid
from tallyflow.operators.versions import get_latest_versions
from tallyflow.plans.common import initialize_working_copy, write_run_report
from tallyflow.plans.streams.replay import TopicReplay
from tallyflow.sources import stores
from tallyflow.sources.parquet import read_events, read_table, write_folder
from tallyflow.sources.scratch import materialize, releases_scratch
from tallyflow.sources.storage import Folder
from tallyflow.sources.streamed import read_dead_letters
from tallyflow.sources.tables import Batch, Table
from tallyflow.streaming import aggregator, continuations

REPAIRED_MESSAGES = schemas.struct_of(
    message_id=schemas.LONG,
    msg_key=schemas.BINARY,
    msg_value=schemas.BINARY,
    ingest_ts=schemas.TIMESTAMP,
    time_source=schemas.STRING,
    raw_digest=schemas.STRING,
)


def stream_to_dashboard_answers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the dashboard backend end to end, from historical and streamed events to chart data.

    `metrics_log/` is seeded with the metrics of `stored_events`, and the stream appends running
    totals that include them. Rejected messages go to `dead_letters/`. Returns the time series
    points and rankings for `dashboard_requests` from that log, one row per request and position.
    """
    replay = TopicReplay(spark, data_dir, output_dir, min_batches=2)
    path_of = replay.folder.path_of
    events = valid(read_events(spark, data_dir)).select(*rollups.METRIC_INPUTS)
    totals = rollups.window_totals(events, rollups.FIVE_MINUTES)
    history = stores.metrics_table(
        spark, path_of("history_totals"), totals.schema
    ).create()
    initialize_working_copy(history, totals, renewable=False, made_from=events)
    log = stores.metrics_log(spark, path_of("metrics_log")).create()
    initial_metrics = rollups.with_write_timestamp(
        rollups.totals_to_metrics(history.read())
    )
    aggregator.log_sink(log).write(initial_metrics, Batch("history", 0))

    decoded = aggregator.decode_with_validation_metrics(replay.messages)
    log_output = continuations.cumulative_log_output(decoded, history, log)
    replay.feed(
        [
            log_output,
            *aggregator.dead_letters(replay.messages, replay.folder.path).outputs,
        ]
    )

    requests_df = read_table(spark, data_dir, "dashboard_requests")
    latest_metrics = get_latest_versions(log.read())
    bucket_position = F.row_number().over(
        Window.partitionBy("request_id").orderBy("bucket_start")
    )
    points = requests.answer_timeseries(requests_df, latest_metrics).withColumn(
        "position", bucket_position
    )
    rankings = requests.answer_top_n(requests_df, latest_metrics).withColumn(
        "endpoint", F.lit("top_n")
    )
    return (
        points.withColumn("endpoint", F.lit("timeseries"))
        .unionByName(rankings, allowMissingColumns=True)
        .select(
            "request_id",
            "position",
            "endpoint",
            "bucket_start",
            "group_key",
            "metric_value",
        )
    )


def live_archive_search(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Search historical and streamed events in a single archive.

    Populates `archive/` and runs the searches in `dashboard_requests` against it, like
    `event_search`. Each hit is identified by its `origin` ('history' or 'stream') and `source_id`.
    """
    _, archive = _populate_archive(spark, data_dir, output_dir)
    requests_df = read_table(spark, data_dir, "dashboard_requests")
    return search.serve_searches(
        requests_df, archive.read(), identity=["origin", "source_id"]
    )


def live_archive_journeys(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Summarize each user's journey across historical and streamed events.

    Populates `archive/` and derives `sessions/` and `funnel/` from it. Returns each user's activity
    span, sessions, pageviews, purchases, spend, furthest funnel step and converted sessions.
    """
    folder, archive = _populate_archive(spark, data_dir, output_dir)
    events = filter_user_activity(archive.read())
    table = stores.session_table(spark, folder.path_of("sessions")).create()
    summaries = rollups.with_write_timestamp(
        sessions.summarize_sessions(events), name="written_at"
    )
    table.replace(table.partitions(), summaries)

    # The session table doesn't cover funnel steps or events without a session. These are read
    # several times, so materialize them to avoid rescanning the archive.
    no_session = F.isnull("session_id")
    journey_events = events.where(
        funnels.is_any_step(funnels.PURCHASE_FUNNEL) | no_session
    )
    journey_events = materialize(
        journey_events.select(*schemas.SESSION_KEY, "event_type", "event_ts", "page")
    )
    step_times = materialize(funnels.compute_journey_times(journey_events))
    funnel_counts = funnels.funnel(journey_events, reached=step_times.where(no_session))
    write_folder(funnel_counts, folder.path_of("funnel"))
    return funnels.summarize_user_journeys(
        journey_events.where(no_session), table.read(), step_times
    )


@releases_scratch
def dead_letter_recovery(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Repair and reprocess the stream's dead letters so that the metrics include them.

    The stream maintains `metrics_5min/` and `dead_letters/`. Dead letters are summarized in
    `triage/`, and unrepairable ones go to `beyond_repair/`. The rest are deduplicated by payload
    and written to `repaired/`, which the stream also reads. Returns the metrics, with the number of
    recovered events and how many of those had their timestamp replaced.
    """
    replay = TopicReplay(spark, data_dir, output_dir)
    folder = replay.folder
    schema = continuations.RECOVERED_METRICS
    folder.make("repaired")
    repaired = spark.readStream.schema(REPAIRED_MESSAGES).parquet(
        folder.path_of("repaired")
    )
    table = stores.metrics_table(spark, folder.path_of("metrics_5min"), schema).create()
    metrics_output = continuations.recovered_metrics_output(
        replay.messages, repaired, table
    )
    dead_letter_job = aggregator.dead_letters(replay.messages, folder.path)
    replay.feed([metrics_output, *dead_letter_job.outputs])

    backlog = read_dead_letters(spark, data_dir, folder.path_of("dead_letters"))
    write_folder(dead_letters.triage(backlog), folder.path_of("triage"))
    _republish_dead_letters(dead_letter_job.result(), folder)
    replay.feed([metrics_output])
    return table.read().select(*schema.names).drop("window_end", "updated_at")


def _populate_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Folder, Table]:
    replay = TopicReplay(spark, data_dir, output_dir)
    archive = stores.event_archive_table(
        spark, replay.folder.path_of("archive")
    ).create()
    events = valid(read_events(spark, data_dir))
    key_columns = {"origin": F.lit(schemas.HISTORY), "source_id": F.col("record_id")}
    history = events.distinct().withColumns(key_columns)
    initialize_working_copy(archive, history, renewable=False, made_from=events)
    replay.feed([continuations.archive_output(replay.messages, archive)])
    return replay.folder, archive


def _republish_dead_letters(rejected: DataFrame, folder: Folder) -> None:
    """Append unprocessed dead letters to `repaired/` or `beyond_repair/`, and report the counts."""
    spark = rejected.sparkSession
    path = folder.path_of("repaired")
    repair_results = materialize(dead_letters.repair_raw_dead_letters(rejected))
    repaired = repair_results.where("is_repaired").withColumn(
        "raw_digest", F.sha2("raw", 256)
    )
    published = spark.read.schema(REPAIRED_MESSAGES).parquet(path)
    deduplicated = first_per_group(repaired, ["raw_digest"], ["message_id"])
    messages = codec.encode_events(deduplicated, F.col("timestamp_text")).select(
        *published.columns
    )
    new_messages = materialize(messages.join(published, "raw_digest", "left_anti"))
    if new_message_count := new_messages.count():
        new_messages.write.parquet(path, mode="append")

    unrepairable_table = stores.dead_letter_table(
        spark, folder.path_of("beyond_repair")
    ).create()
    new_unrepairable = repair_results.where(~F.col("is_repaired")).join(
        unrepairable_table.read(), "message_id", "left_anti"
    )
    write_run_report(
        folder,
        published=new_message_count,
        beyond_repair=unrepairable_table.append(new_unrepairable),
    )
