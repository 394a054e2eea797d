"""Replay of a stored topic through a streaming job, for backfills and testing."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans.common import output_folder, write_run_report
from tallyflow.sources.parquet import read_table, table_path
from tallyflow.sources.topic import FileBackedTopic
from tallyflow.streaming import runtime

_BATCH_BYTES_PER_CORE = 256 * 2**20
_MIN_BATCHES = 2


class TopicReplay:
    """Replays the stored topic as the stream `messages`. Reuse the same `output_dir` to resume.

    By default the topic's files are streamed in place. However, Spark neither sorts files nor
    splits them across micro-batches. If a job needs its batches in broker timestamp order
    (`in_order`), or `min_batches` exceeds the file count, it reads slices that are copied one at a
    time instead. An output folder keeps the mode of its first run, even if the topic changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        min_batches: int = 1,
        in_order: bool = False,
    ) -> None:
        # Fail fast on a missing column, which a streaming read would silently fill with nulls.
        read_table(spark, data_dir, "topic_messages")
        self.folder = output_folder(spark, output_dir, "stream")
        self._progress_dir = runtime.get_checkpoint_dir(self.folder.path)
        path = table_path(data_dir, "topic_messages")
        self._topic = topic = FileBackedTopic(spark, path, self.folder.path_of("topic"))
        self._is_first_run = topic.is_sliced is None

        # An interrupted run has no new files when it resumes, so size its batches from all files.
        file_sizes = (topic.new_files or topic.files).values()
        num_files = len(file_sizes)
        batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        num_batches = max(
            min_batches, math.ceil(sum(file_sizes) / batch_bytes), _MIN_BATCHES
        )
        if (
            topic.is_sliced
            or self._is_first_run
            and (in_order or num_files < min_batches)
        ):
            self.messages = topic.stream_in_slices(num_batches)
        else:
            self.messages = topic.stream_in_place(max(num_files // num_batches, 1))

    def run(
        self,
        build_job: Callable[[DataFrame, str], runtime.StreamJob],
        interrupt: bool = False,
    ) -> DataFrame:
        """Build a job on the stream, run it over all messages, and return its result."""
        job = build_job(self.messages, self.folder.path)
        self.feed(job.outputs, interrupt=interrupt)
        return job.result()

    def feed(
        self,
        outputs: Sequence[runtime.Output],
        on_progress: runtime.ProgressCallback | None = None,
        interrupt: bool = False,
    ) -> None:
        """Run `outputs` until all messages are processed. Progress goes to the run report by default.

        The queries are restarted after every slice and, with `interrupt`, after the first batch.
        """
        on_progress = on_progress or self._report_batches

        def process_available() -> None:
            runtime.run(outputs, self._progress_dir, None, on_progress)

        if self._topic.is_sliced:
            self._topic.play(process_available)
            return
        if interrupt and self._is_first_run:
            runtime.run(
                outputs, self._progress_dir, on_progress=on_progress, stop_after_batch=0
            )
        process_available()

    def _report_batches(self, batches: Sequence[runtime.BatchRecord]) -> None:
        batch_stats = [
            {**b._asdict(), "started_at": b.started_at.isoformat()} for b in batches
        ]
        write_run_report(self.folder, batches=batch_stats)
