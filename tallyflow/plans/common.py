"""Shared job helpers: default timestamps, output folders, working copies and run reports."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.scratch import scratch_folder
from tallyflow.sources.storage import Folder
from tallyflow.sources.tables import Batch, Table

log = logging.getLogger(__name__)

# Jobs take "now" as a parameter instead of reading the clock, so runs are reproducible. This is the
# default; a scheduler passes its own.
AS_OF = datetime(2026, 9, 30, tzinfo=timezone.utc)

# By default, models are trained on data before this time and evaluated on the rest.
HOLDOUT_START = datetime(2026, 9, 21, tzinfo=timezone.utc)

# Writer id used to populate a working copy. Its batch number is a checksum of the input.
_INPUT_COPY_WRITER = "input-copy"


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> Folder:
    """Return the folder at `output_dir`, or a new scratch folder if none is given."""
    return Folder(spark, output_dir or scratch_folder(spark, job_name))


def initialize_working_copy(
    table: Table,
    df: DataFrame,
    renewable: bool = True,
    made_from: DataFrame | None = None,
) -> None:
    """Initialize `table` from `df`, unless an earlier run already did so from the same input.

    If the input has changed, the table is overwritten. This raises instead if it isn't `renewable`,
    because later loads that can't be replayed depend on the old copy. For derived data, pass the
    source as `made_from` to detect changes from its checksum.
    """
    source_df = df if made_from is None else made_from
    hash_sum = F.sum(F.xxhash64(*source_df.columns).cast("decimal(38, 0)"))
    (checksum,) = source_df.agg(
        F.coalesce(F.pmod(hash_sum, F.lit(2**62)).cast("long"), F.lit(-1))
    ).first()
    if checksum == table.last_batch(_INPUT_COPY_WRITER):
        return
    if table.version() and not renewable:
        raise ValueError(
            "the input has changed since this output folder began; use a new folder"
        )
    table.replace(table.partitions(), df, Batch(_INPUT_COPY_WRITER, checksum))


def write_run_report(folder: Folder, **metrics: object) -> None:
    """Log a run's metrics and write them as a JSON file under `reports/` in its output folder."""
    report_json = json.dumps(metrics)
    log.info("%s: %s", folder.path, report_json)
    report_name = folder.new_name(
        f"reports/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    )
    folder.publish_text(f"{report_name}.json", report_json)
