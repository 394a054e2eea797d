"""Tests for micro-batches, restarts, replays and sink failures. Malformed payloads are synthetic."""

from __future__ import annotations

import math
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyflow.plans.expected import expected_sql
from tallyflow.plans.streams import jobs
from tallyflow.plans.streams.replay import TopicReplay
from tallyflow.schemas import INT, STRING, TIMESTAMP, TOPIC_MESSAGES, struct_of
from tallyflow.session import session_settings
from tallyflow.sources import stores, topic
from tallyflow.sources.tables import Table
from tallyflow.streaming import aggregator, journeys, runtime, windows
from tallyflow.streaming.aggregator import AggregatorTables
from tallyflow.streaming.progress import ProgressTable
from tallyflow.streaming.runtime import Sink
from tests.builders import (
    make_arrow_table,
    at,
    error,
    collect_rows,
    message,
    add_topic_metadata,
    purchase,
    reports,
    collect_sorted_rows,
    create_streaming_session,
    view,
    write_tables,
)
from tests.comparison import assert_same_table, query_rows, run_sql

pytestmark = pytest.mark.usefixtures("few_state_partitions")


class StreamHarness:
    """Write test messages to a file-based topic and restart the streaming job for each batch."""

    def __init__(self, spark, folder: Path, build_job) -> None:
        self._inbox = folder / "topic"
        self._inbox.mkdir()
        self._sent = 0
        self.output_dir = folder / "out"
        self.progress_dir = runtime.get_checkpoint_dir(str(self.output_dir))
        self.records: list[runtime.BatchRecord] = []
        self.job = build_job(
            topic.read_file_stream(spark, str(self._inbox)), str(self.output_dir)
        )

    def put(self, *messages: dict) -> None:
        rows = add_topic_metadata(
            [m if "msg_value" in m else message(m) for m in messages], self._sent + 1
        )
        self._sent += len(rows)
        pq.write_table(
            make_arrow_table(TOPIC_MESSAGES, rows),
            self._inbox / f"{self._sent}.parquet",
        )

    def catch_up(self) -> None:
        runtime.run(self.job.outputs, self.progress_dir, None, self.records.extend)

    def send(self, *messages: dict) -> None:
        self.put(*messages)
        self.catch_up()

    def send_with_crash(self, *messages: dict) -> None:
        """Send a batch, fail between the sink writes and the checkpoint commit, then restart."""
        output = self.job.outputs[0]
        original_sinks, output.sinks = output.sinks, [
            *output.sinks,
            Sink("crash", fail),
        ]
        with pytest.raises(StreamingQueryException, match="sink is down"):
            self.send(*messages)
        output.sinks = original_sinks
        self.catch_up()

    def result(self, *columns: str) -> list[tuple]:
        return collect_sorted_rows(self.job.result(), *columns)

    def state_rows(self) -> int:
        output_name = self.job.outputs[0].name
        return [
            record.state_rows for record in self.records if record.output == output_name
        ][-1]


def fail(*_):
    raise OSError("the sink is down")


@pytest.fixture
def feed(spark, tmp_path):
    return lambda build_job: StreamHarness(spark, tmp_path, build_job)


def test_ingest_updates_windows_of_any_age_and_is_idempotent_on_replay(spark, feed):
    stream = feed(aggregator.ingest)
    stream.send(view(duration_ms=10), view(at("12:00", days=2000)), message(b"{oops"))
    stream.send_with_crash(view("12:01", duration_ms=30), message(None))

    tables = AggregatorTables.create(spark, str(stream.output_dir))
    for table in (tables.metrics_5min, tables.metrics_15min):
        assert collect_sorted_rows(table.read(), "event_count", "avg_duration_ms") == [
            (1, 1000.0),
            (2, 20.0),
        ]
    assert collect_sorted_rows(tables.metrics_log.read(), "event_count") == [
        (1,),
        (1,),
        (2,),
    ]
    assert len(set(collect_rows(tables.metrics_log.read(), "doc_id"))) == 3
    assert collect_sorted_rows(tables.dead_letters.read(), "message_id", "raw") == [
        (3, b"{oops"),
        (5, None),
    ]


def test_restart_reads_only_new_input_and_empty_batch_writes_nothing(spark, feed):
    stream = feed(aggregator.metrics_15min)
    stream.send_with_crash(view(), view())
    files_before = set(stream.output_dir.rglob("*.parquet"))
    stream.send(message(b"{oops"))
    assert set(stream.output_dir.rglob("*.parquet")) == files_before
    stream.send(view())
    assert stream.result("event_count") == [(3,)]
    assert [(r.rows_read, r.rows_rejected, r.rows_written) for r in stream.records] == [
        (None, None, None),
        (2, 0, 1),
        (1, 1, 0),
        (1, 0, 1),
    ]


def test_log_sink_failure_is_reported_without_stopping_job(feed):
    stream = feed(aggregator.metrics_5min)
    [output] = stream.job.outputs
    table_sink, log_sink = output.sinks
    output.sinks = [table_sink, log_sink._replace(write=fail)]
    stream.send(view())
    assert stream.result("sink", "event_count") == [("table", 1)]
    assert [record.failed_sinks for record in stream.records] == [["metrics_log"]]


def test_table_sink_failure_stops_all_queries_before_log_is_written(spark, feed):
    stream = feed(aggregator.ingest)
    table_sink, log_sink = stream.job.outputs[0].sinks
    stream.job.outputs[0].sinks = [table_sink._replace(write=fail), log_sink]
    stream.put(view())
    with pytest.raises(StreamingQueryException, match="sink is down"):
        runtime.run(stream.job.outputs, stream.progress_dir, timedelta(seconds=1))
    assert spark.streams.active == []
    assert (
        AggregatorTables.create(spark, str(stream.output_dir))
        .metrics_log.read()
        .isEmpty()
    )


def test_progress_table_records_every_batch_including_failures(spark, tmp_path):
    topic_dir = tmp_path / "topic_messages.parquet"
    topic_dir.mkdir()
    for row in add_topic_metadata([message(b"{oops")] * 4):
        pq.write_table(
            make_arrow_table(TOPIC_MESSAGES, [row]),
            topic_dir / f"{row['message_id']}.parquet",
        )
    replay = TopicReplay(spark, str(tmp_path), None, min_batches=4)
    [output] = aggregator.dead_letters(replay.messages, replay.folder.path).outputs
    output.sinks = [
        *output.sinks,
        Sink("flaky", lambda _, batch: batch.number == 3 and fail()),
    ]
    progress_table = ProgressTable(spark, str(tmp_path / "batches"))

    low_progress_retention = session_settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    )
    with low_progress_retention, pytest.raises(
        StreamingQueryException, match="sink is down"
    ):
        replay.feed([output], progress_table.record)
    actual = collect_sorted_rows(
        progress_table.read(), "batch_id", "rows_written", "failed_sinks"
    )
    assert actual == [(0, 1, ""), (1, 1, ""), (2, 1, ""), (3, None, "flaky")]


def test_job_with_trigger_interval_runs_until_any_query_is_stopped(spark, feed):
    stream = feed(aggregator.ingest)
    stream.put(view())
    output_names = []

    def stop_first_query(_):
        if not output_names:
            output_names.extend(
                sorted(query.name.split("-")[0] for query in spark.streams.active)
            )
            threading.Thread(target=spark.streams.active[0].stop).start()

    runtime.run(
        stream.job.outputs, stream.progress_dir, timedelta(seconds=1), stop_first_query
    )
    assert output_names == ["dead_letters", "metrics_15min", "metrics_5min"]
    assert spark.streams.active == []


def test_dead_letters_can_be_written_to_any_connector_sink(spark, feed, tmp_path):
    stream = feed(aggregator.dead_letters)
    path = str(tmp_path / "elsewhere")
    stream.job.outputs[0].sinks = [
        runtime.connector_sink("orc", {"path": path}, topic.to_kafka)
    ]
    stream.send(view(), message(b"{}"))
    expected_payload = b'{"ingest_ts":"2026-09-29T12:00:00.000+00:00"}'
    assert collect_rows(spark.read.orc(path)) == [(None, expected_payload)]


def test_archive_is_partitioned_by_event_date_and_stores_each_message_once(feed):
    stream = feed(aggregator.event_archive)
    stream.send(view(), view(), message(b"{}"))
    stream.send(message(error(at("23:59:59", days=-1)), arrival="12:00"))
    assert stream.result("message_id", "severity") == [
        (1, None),
        (2, None),
        (4, "error"),
    ]
    partitions = sorted(
        path.name for path in stream.output_dir.glob("event_archive/event_date=*")
    )
    assert partitions == ["event_date=2026-09-28", "event_date=2026-09-29"]


def test_bounded_lateness_evicts_old_windows_and_quarantines_future_events(spark, feed):
    stream = feed(windows.bounded_lateness_counts)
    stream.send(view("12:00"), message(view(at("12:00", days=900)), arrival="12:00"))
    stream.send(message(view("12:01"), arrival="12:09"), view("13:00"))
    stream.send(
        message(view("12:02"), arrival="13:01"), message(view("12:51"), arrival="13:01")
    )
    assert stream.result("window_start", "event_count") == [
        (at("12:00"), 2),
        (at("12:50"), 1),
        (at("13:00"), 1),
    ]
    assert stream.state_rows() == 2
    quarantined_df = stores.dead_letter_table(
        spark, str(stream.output_dir / "future_dated")
    ).read()
    assert collect_rows(quarantined_df, "message_id", "reject_reason") == [
        (2, "future_timestamp")
    ]


def test_deduplicates_across_restarts_and_evicts_expired_state(feed):
    stream = feed(windows.deduplicated_metrics)
    stream.send(
        purchase(), purchase(), message(view(at("12:00", days=1)), arrival="12:00")
    )
    stream.send_with_crash(
        message(purchase(), at("12:00", days=1)), purchase(amount_usd=30.0)
    )
    stream.send(view(at("12:00", days=4)))
    assert stream.result("event_type", "event_count", "avg_amount_usd") == [
        ("pageview", 1, None),
        ("pageview", 1, None),
        ("purchase", 2, 20.0),
    ]
    assert stream.state_rows() == 1


def test_page_entering_top_n_includes_views_from_earlier_batches(feed):
    stream = feed(
        lambda messages, output_dir: windows.top_pages(messages, output_dir, limit=2)
    )
    stream.send(*(view(page=page) for page in "aaaabbc"), view("13:00", "z"))
    stream.send_with_crash(view(page="c"), view(page="c"))
    assert stream.result("hour_start", "position", "page", "view_count") == [
        (at("12:00"), 1, "a", 4),
        (at("12:00"), 2, "c", 3),
        (at("13:00"), 1, "z", 1),
    ]


def test_each_batch_appends_one_snapshot_and_rejected_messages_advance_its_timestamp(
    spark, feed
):
    stream = feed(windows.live_snapshots)
    stream.send_with_crash(view("12:00"), purchase("12:05"), error("12:06"))
    assert stream.result() == [(at("12:06"), 1, 1, 1, 3, 10.0, 33.33)]
    stream.send(message(b"{oops", arrival="12:11"))
    stream.send(view("12:07"))
    assert stream.result() == [(at("12:11"), 1, 1, 1, 3, 10.0, 33.33)]
    assert spark.read.parquet(str(stream.output_dir / "snapshots")).count() == 3


def test_late_view_updates_last_page_of_session_ending_in_purchase(feed):
    stream = feed(journeys.user_sessions)
    stream.send(view("12:00", "/cart"), purchase("12:05"), view(session_id="s-idle"))
    idle_session = stream.result()[-1]
    stream.send_with_crash(view("12:03", "/checkout"))
    columns = ("ended_at", "page_count", "purchase_count", "last_page")
    assert stream.result(*columns) == [
        (at("12:00"), 1, 0, "/"),
        (at("12:05"), 2, 1, "/checkout"),
    ]
    assert stream.result()[-1] == idle_session


def test_late_event_merges_open_sessions_and_closed_sessions_are_evicted(feed):
    stream = feed(journeys.inactivity_sessions)
    stream.send(view("12:00"), purchase("13:00"))
    assert stream.result("page_count", "purchase_count") == [(0, 1), (1, 0)]
    stream.send(message(view("12:30"), arrival="13:30"))
    merged_session = ("u-1", at("12:00"), at("13:00"), 2, 1, 10.0)
    assert stream.result() == [merged_session]
    stream.send_with_crash(view("20:00"))
    assert stream.result() == [
        merged_session,
        ("u-1", at("20:00"), at("20:00"), 1, 0, 0.0),
    ]
    assert stream.state_rows() == 1


def test_checkouts_join_purchases_in_any_arrival_order_and_old_events_expire(feed):
    stream = feed(journeys.checkout_outcomes)
    columns = ("message_id", "purchase_count", "spent_usd", "abandoned")
    stream.send(view("12:00", "/checkout"), purchase("12:00"), purchase("12:50", 5.0))
    assert stream.result(*columns) == [(1, 0, 0.0, True)]
    stream.send_with_crash(view("12:20", "/checkout"), purchase("12:30", 7.0))
    assert stream.result(*columns) == [(1, 1, 7.0, False), (4, 2, 12.0, False)]
    stream.send(purchase(at("12:00", days=3)))
    assert stream.result(*columns) == [(1, 1, 7.0, False), (4, 2, 12.0, False)]
    retained_partitions = {
        file.parts[-3] for file in stream.output_dir.glob("recent_events/*/*/*.parquet")
    }
    assert retained_partitions == {"event_date=2026-10-02"}


def test_funnel_counts_buffered_steps_when_first_step_arrives_late(feed):
    stream = feed(journeys.funnel_progress)
    stream.send(view("12:10", "/cart"), view("12:20", "/checkout"), purchase("12:20"))
    assert stream.result() == []
    stream.send(view("12:30", "/products"), view("12:40", "/cart"))
    assert stream.result() == [("u-1", 2, at("12:30"), at("12:40"), None, None)]
    stream.send_with_crash(view("12:00", "/products"))
    assert stream.result() == [("u-1", 3, at("12:00"), at("12:10"), at("12:20"), None)]


def corrupt_files(files):
    chars_written = [file.write_text("made unreadable for this test") for file in files]
    assert chars_written


def test_session_batch_does_not_read_target_table(feed):
    stream = feed(journeys.user_sessions)
    stream.send(view(), view(session_id="s-2"))
    corrupt_files(stream.output_dir.glob("sessions/*/*/*.parquet"))
    stream.send(view("12:01"))
    assert [record.rows_written for record in stream.records] == [2, 1]


def test_checkout_batch_prunes_date_partitions(feed):
    stream = feed(journeys.checkout_outcomes)
    stream.send(purchase(at("20:00", days=-1)))
    corrupt_files(stream.output_dir.glob("recent_events/*/*/*.parquet"))
    stream.send(view("12:00", "/checkout"))
    assert stream.result("abandoned") == [(True,)]


def test_funnel_batch_upserts_only_changed_users_without_reading_target_table(feed):
    stream = feed(journeys.funnel_progress)
    stream.send(
        *(
            view("12:00", "/products", user_id=user)
            for user in ("u-1", "u-2", "u-3", "")
        )
    )
    files_before = set(stream.output_dir.glob("funnel_progress/*/*/*.parquet"))
    corrupt_files(files_before)
    stream.send(
        view("12:00", "/products", user_id="u-2"),
        view("11:00", "/cart", user_id="u-3"),
        view("12:00", "/products", user_id=None),
        view("12:05", None),
        *(view("12:10", "/cart", user_id=user) for user in ("u-1", "u-1", "")),
        view("12:20", "/checkout"),
    )
    new_files = (
        set(stream.output_dir.glob("funnel_progress/*/*/*.parquet")) - files_before
    )
    rows = [
        row for file in new_files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert sorted((row["user_id"], row["furthest_step"]) for row in rows) == [
        ("", 2),
        ("u-1", 3),
    ]


@pytest.mark.parametrize("failing_column", ["furthest_step", "step"])
def test_funnel_progress_recovers_when_either_write_fails(
    feed, monkeypatch, failing_column
):
    stream = feed(journeys.funnel_progress)
    original_append = Table.append

    def append_or_fail(table, df, batch):
        return (fail if failing_column in table.schema.names else original_append)(
            table, df, batch
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is down"
    ):
        patch.setattr(Table, "append", append_or_fail)
        stream.send(view("12:00", "/products"), view("12:20", "/checkout"))
    stream.catch_up()
    assert stream.result("furthest_step") == [(1,)]
    stream.send(view("12:10", "/cart"))
    assert stream.result() == [("u-1", 3, at("12:00"), at("12:10"), at("12:20"), None)]


def test_funnel_events_that_cannot_affect_progress_are_pruned(spark, feed):
    stream = feed(journeys.funnel_progress)
    stream.send(*(view(f"12:{minute}", "/cart") for minute in range(10, 20)))
    stream.send(view("12:11", "/products"), view("12:30", "/products"))
    stream.send(view("12:40", "/cart"))
    path = str(stream.output_dir / "funnel_events")
    schema = struct_of(user_id=STRING, event_ts=TIMESTAMP, step=INT)
    retained_df = Table(
        spark, path, schema, stores.partition_by_user(spark, path)
    ).read()
    expected = [(0, at("12:11")), (1, at("12:10")), (1, at("12:11")), (1, at("12:12"))]
    assert collect_sorted_rows(retained_df, "step", "event_ts") == expected


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_bounded_lateness_counts_are_between_on_time_and_accepted_counts(
    spark, datasets, dataset
):
    bounds = query_rows(
        datasets[dataset],
        """SELECT event_type, region_key, time_bucket(INTERVAL 5 MINUTE, event_ts),
                  count(*) FILTER (event_ts > newest - INTERVAL 10 MINUTE), count(*)
           FROM (SELECT *, max(event_ts) OVER (ORDER BY ingest_ts) AS newest
                 FROM accepted_messages WHERE event_ts <= ingest_ts + INTERVAL 5 MINUTE)
           GROUP BY ALL""",
    )
    counts_df = jobs.stream_bounded_lateness_counts(spark, datasets[dataset])
    actual = {row[:3]: row[3] for row in collect_rows(counts_df)}
    assert actual.keys() <= {row[:3] for row in bounds}
    assert all(
        on_time <= actual.get(tuple(key), 0) <= accepted
        for *key, on_time, accepted in bounds
    )


@pytest.mark.parametrize("dataset", ["sf0.1", "awkward"])
def test_streaming_percentile_rank_error_is_within_half_a_percent(
    spark, datasets, dataset
):
    query = """SELECT date_trunc('hour', event_ts), list_sort(list(duration_ms))
                   FROM accepted_messages
                   WHERE event_type = 'pageview' AND duration_ms IS NOT NULL GROUP BY ALL"""
    durations_by_hour = dict(query_rows(datasets[dataset], query))
    actual = collect_rows(
        jobs.stream_approx_duration_percentiles(spark, datasets[dataset])
    )
    assert sorted(row[:2] for row in actual) == sorted(
        (h, len(durations_by_hour[h])) for h in durations_by_hour
    )
    for hour, count, *estimates in actual:
        for percentile, estimate in zip((50, 95, 99), estimates):
            lower_idx = max(math.floor(count * (percentile - 0.5) / 100) - 1, 0)
            upper_idx = min(math.ceil(count * (percentile + 0.5) / 100), count - 1)
            assert (
                durations_by_hour[hour][lower_idx]
                <= estimate
                <= durations_by_hour[hour][upper_idx]
            )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_resumes_after_failure_and_rerun_is_idempotent(spark, tmp_path, files):
    topic_dir = tmp_path / "topic_messages.parquet"
    out_dir = tmp_path / "out"
    topic_dir.mkdir()
    messages = add_topic_metadata(
        [message(b"{oops", f"12:{minute}") for minute in range(10, 22)]
    )
    for part in range(files):
        table = make_arrow_table(TOPIC_MESSAGES, messages[part::files])
        pq.write_table(table, topic_dir / f"{part}.parquet")

    def build_job_failing_on_second_batch(stream_df, output_dir):
        job = aggregator.dead_letters(stream_df, output_dir)
        failing_sink = Sink("crash", lambda _, batch: batch.number and fail())
        job.outputs[0].sinks = [*job.outputs[0].sinks, failing_sink]
        return job

    with pytest.raises(StreamingQueryException, match="sink is down"):
        TopicReplay(spark, str(tmp_path), str(out_dir), min_batches=2).run(
            build_job_failing_on_second_batch
        )
    for _ in range(2):
        dead_letters_df = jobs.stream_dead_letters(
            spark, str(tmp_path), output_dir=str(out_dir)
        )
        assert collect_sorted_rows(dead_letters_df, "message_id") == [
            (message_id,) for message_id in range(1, 13)
        ]
    assert (out_dir / "topic" / "delivered").exists() == (files == 1)


@pytest.mark.parametrize(
    "name",
    ["stream_sliding_error_rate", "stream_metrics_15min", "stream_late_revisions"],
)
def test_incremental_run_after_topic_append_matches_full_run(spark, tmp_path, name):
    messages = add_topic_metadata(
        [message(view(f"12:{minute}")) for minute in range(10, 28)]
    )
    full_data_dir = write_tables(tmp_path / "whole", topic_messages=messages)

    def check_incremental_run(file_counts):
        data_dir = tmp_path / "from{}to{}".format(*file_counts)
        topic_dir = data_dir / "topic_messages.parquet"
        topic_dir.mkdir(parents=True)
        for rows, file_ids in (
            (messages[:12], range(file_counts[0])),
            (messages[12:], range(*file_counts)),
        ):
            for part, file_id in enumerate(file_ids):
                table = make_arrow_table(TOPIC_MESSAGES, rows[part :: len(file_ids)])
                pq.write_table(table, topic_dir / f"{file_id}.parquet")
            result_df = getattr(jobs, name)(
                create_streaming_session(spark),
                str(data_dir),
                output_dir=f"{data_dir}/out",
            )
        assert_same_table(
            result_df.toArrow(), run_sql(full_data_dir, expected_sql()[name])
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_incremental_run, [(1, 2), (4, 5), (1, 4)]))


def test_topic_is_streamed_in_place_and_rejected_if_rewritten(spark, tmp_path):
    def write_topic_and_run(message_count):
        data_dir = write_tables(
            tmp_path / "in",
            topic_messages=add_topic_metadata([message(b"{")] * message_count),
        )
        return jobs.stream_dead_letters(
            spark, data_dir, output_dir=str(tmp_path / "out")
        )

    assert write_topic_and_run(1).count() == 1
    assert not (tmp_path / "out" / "topic" / "delivered").exists()
    with pytest.raises(ValueError, match="rewritten"):
        write_topic_and_run(50)


def test_replay_deletes_staged_topic_files_and_can_be_rerun(spark, tmp_path):
    messages = add_topic_metadata([message(view("12:00")), message(view("12:01"))])
    data_dir = write_tables(tmp_path / "in", topic_messages=messages)
    out_dir = tmp_path / "out"
    for _ in range(2):
        metrics_df = jobs.stream_metrics_15min(spark, data_dir, output_dir=str(out_dir))
        assert collect_rows(metrics_df, "event_count") == [(2,)]
        assert not list((out_dir / "topic").rglob("*.parquet"))


def test_replay_reports_row_counts_per_batch(spark, tmp_path):
    times = ["12:00", "12:01", "12:04", "12:05", "12:06", "12:07"]
    data_dir = write_tables(
        tmp_path / "in",
        topic_messages=add_topic_metadata([message(view(t)) for t in times]),
    )
    jobs.stream_metrics_5min(spark, data_dir, output_dir=str(tmp_path / "out"))
    batches = [
        batch for report in reports(tmp_path / "out") for batch in report["batches"]
    ]
    assert [(b["rows_read"], b["rows_written"]) for b in batches] == [
        (2, 1),
        (2, 2),
        (2, 1),
    ]


def test_progress_report_accounts_for_every_message(spark, datasets):
    data_dir = datasets["awkward"]
    [(total_count,)] = query_rows(data_dir, "SELECT count(*) FROM topic_messages")
    [(rejected_count,)] = query_rows(data_dir, "SELECT count(*) FROM refused_messages")
    progress_df = jobs.stream_progress_report(spark, data_dir)
    totals_df = progress_df.groupBy("output").sum(
        "rows_read", "rows_rejected", "sink_failures"
    )
    outputs = ["dead_letters", "metrics_15min", "metrics_5min"]
    assert collect_sorted_rows(totals_df) == [
        (name, total_count, rejected_count, 0) for name in outputs
    ]
    assert progress_df.where(
        "output = 'dead_letters' AND rows_written <> rows_rejected"
    ).isEmpty()
    assert progress_df.where("within_trigger <> (duration_ms <= 30000)").isEmpty()
