"""Readers that adapt streaming output to the input table schemas, so batch jobs can use either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.functions.payloads import decode_utf8
from tallyflow.sources import stores
from tallyflow.sources.parquet import read_events, read_repartitioned, read_table
from tallyflow.sources.storage import Folder


def events_from(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> DataFrame:
    """Read events from the archive at `archive_dir` if given, otherwise from `stored_events`.

    In a stream-only archive, `record_id` is the `message_id`. If the archive also holds historical
    events, the lowest bit of `record_id` encodes the origin so that IDs don't collide.
    """
    if not archive_dir:
        return read_events(spark, data_dir)
    if Folder(spark, archive_dir).exists("_versions"):
        is_streamed = (F.col("origin") == schemas.STREAM).cast("long")
        record_id = F.shiftleft("source_id", 1).bitwiseOR(is_streamed)
        return (
            stores.event_archive_table(spark, archive_dir)
            .read()
            .withColumn("record_id", record_id)
        )
    schema = schemas.struct_of(
        schemas.STORED_EVENTS, message_id=schemas.LONG, event_date=schemas.DATE
    )
    events = spark.read.schema(schema).parquet(archive_dir)
    return events.withColumn("record_id", F.col("message_id"))


def read_metrics_log(
    spark: SparkSession, data_dir: str, log_dir: str | None
) -> DataFrame:
    """Read a stream's metrics log from `log_dir` if given, otherwise read `metrics_log`."""
    if not log_dir:
        return read_table(spark, data_dir, "metrics_log")
    return stores.metrics_log(spark, log_dir).read().select(*schemas.METRICS_LOG.names)


def read_dead_letters(
    spark: SparkSession, data_dir: str, dead_letter_dir: str | None
) -> DataFrame:
    """Read a stream's dead letters from `dead_letter_dir` if given, otherwise read `dead_letters`.

    The payload holds the parsed fields, or the raw text if the message is not a JSON object.
    """
    if not dead_letter_dir:
        return read_repartitioned(spark, data_dir, "dead_letters")
    is_malformed = F.col("reject_reason") == "malformed_json"
    payload = F.when(is_malformed, decode_utf8("raw")).otherwise(
        decode_utf8("msg_value")
    )
    dead_letters = stores.dead_letter_table(spark, dead_letter_dir).read()
    return dead_letters.select("message_id", payload, "ingest_ts").toDF(
        *schemas.DEAD_LETTERS.names
    )
