"""Stored tables: upserts, failures, expiry, and what may be deleted."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyflow.operators import upkeep
from tallyflow.plans.dashboard.jobs import messages_to_dashboard
from tallyflow.plans.journeys.jobs import sessions_merge
from tallyflow.plans.metrics import jobs as metric_jobs
from tallyflow.plans.retention import jobs as retention_jobs
from tallyflow.schemas import METRIC_KEY, METRICS, SESSION_STORE
from tallyflow.session import session_settings
from tallyflow.sources import stores, tables
from tallyflow.sources.parquet import latest_successful_output
from tallyflow.sources.scratch import (
    Iterations,
    materialize,
    releases_scratch,
    scratch_folder,
    scratch_scope,
)
from tallyflow.sources.storage import Folder
from tallyflow.sources.tables import Batch, KeyedTable, partition_by_date
from tests.builders import (
    NOW,
    make_arrow_table,
    at,
    make_events_df,
    make_df,
    collect_rows,
    make_metrics_log_df,
    message,
    make_messages_df,
    metric,
    make_metrics_df,
    add_topic_metadata,
    purchase,
    reports,
    collect_sorted_rows,
    stored,
    view,
    write_tables,
)


def counts(table):
    return [
        count
        for _, count in collect_sorted_rows(table.read(), "window_start", "event_count")
    ]


def data_files(folder):
    return set(folder.rglob("*.parquet"))


def fail(*_):
    raise OSError("the disk is gone")


def test_the_row_written_last_replaces_the_whole_stored_row(spark, tmp_path):
    table = stores.metrics_table(spark, str(tmp_path)).create()
    table.upsert(
        make_metrics_df(metric("12:00", 9, avg_duration_ms=5.0), metric("12:05", 1))
    )
    assert (
        table.upsert(make_metrics_df(metric("12:00", 2, updated_at=at("11:00")))) == 1
    )
    assert collect_sorted_rows(table.read(), "event_count", "avg_duration_ms") == [
        (1, None),
        (2, None),
    ]


def test_versioned_updates_may_come_in_any_order_and_twice(spark, tmp_path):
    table = stores.versioned_metrics_table(spark, str(tmp_path)).create()
    winner = metric(event_count=3, updated_at=at("13:00"), doc_id=5)
    losers = [
        metric(event_count=1, doc_id=9),
        {**winner, "event_count": 2, "doc_id": None},
    ]
    for row in [winner, winner, *losers]:
        table.upsert(make_metrics_log_df(row))
    assert counts(table) == [3]


def test_a_batch_is_taken_once_per_writer(spark, tmp_path):
    log = stores.metrics_log(spark, str(tmp_path)).create()
    batches = [
        Batch("one", 0),
        Batch("one", 0),
        Batch("two", 0),
        Batch("one", 1),
        Batch("one", 0),
    ]
    assert [log.append(make_metrics_log_df(metric()), batch) for batch in batches] == [
        1,
        0,
        1,
        1,
        0,
    ]
    assert counts(log) == [1, 1, 1]


def test_a_write_that_fails_at_any_point_leaves_the_table_as_it_was(
    spark, tmp_path, monkeypatch
):
    table = stores.metrics_table(spark, str(tmp_path)).create()
    table.upsert(make_metrics_df(metric("12:00", 1), metric("12:05", 2)))
    update = make_metrics_df(metric("12:00", 7))

    with pytest.raises(Exception, match="lost executor"):
        table.upsert(
            update.withColumn(
                "event_count", F.raise_error("lost executor").cast("long")
            )
        )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", fail)
        table.upsert(update)

    reopened = stores.metrics_table(spark, str(tmp_path)).create()
    assert counts(reopened) == [1, 2]
    reopened.upsert(update)
    assert counts(reopened) == [7, 2]


def test_rows_of_the_wrong_type_and_tables_that_do_not_exist_are_errors(
    spark, tmp_path
):
    table = stores.metrics_table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="event_count: expected bigint, found string"):
        table.create().upsert(
            make_metrics_df(metric()).withColumn("event_count", F.lit("1"))
        )


def test_a_long_run_keeps_few_layers_and_few_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    partitioning = partition_by_date("window_date", "window_start")
    table = KeyedTable(
        spark, str(tmp_path), METRICS, partitioning, METRIC_KEY, max_layers=2
    )
    table.create().upsert(make_metrics_df(metric(at("12:00", days=-1), 100)))
    [untouched] = data_files(tmp_path)
    for count in range(8):
        table.upsert(make_metrics_df(metric("12:00", count)))
    assert counts(table) == [100, 7]
    assert untouched in data_files(tmp_path) and len(data_files(tmp_path)) <= 5


def test_merging_small_layers_leaves_a_large_older_one_alone(spark, tmp_path):
    partitioning = partition_by_date("window_date", "window_start")
    table = KeyedTable(
        spark, str(tmp_path), METRICS, partitioning, METRIC_KEY, max_layers=3
    )
    table.create()
    for count in (1, 2, 3, 4):
        table.upsert(make_metrics_df(metric(f"12:0{count}", count)))
    [merged] = table.read().inputFiles()
    for count in (5, 6, 7):
        table.upsert(make_metrics_df(metric("12:01", count)))
    assert counts(table) == [7, 2, 3, 4]
    files = table.read().inputFiles()
    assert merged in files and len(files) == 2


def test_only_files_of_the_same_run_are_ever_deleted(spark, tmp_path):
    stores.metrics_table(spark, str(tmp_path)).create().upsert(
        make_metrics_df(metric("12:00", 1))
    )
    [earlier] = data_files(tmp_path)
    table = stores.metrics_table(spark, str(tmp_path))
    table.upsert(make_metrics_df(metric("12:00", 2)))
    table.compact()
    assert str(earlier.parent) in table.vacuum()
    assert earlier.exists() and len(data_files(tmp_path)) == 2
    assert counts(table) == [2]
    assert not Folder(spark, str(tmp_path)).discard("_versions")


def test_expiry_rewrites_only_partitions_with_expired_rows(spark, tmp_path):
    edge = NOW - timedelta(days=3)
    old_window = at("12:00", days=-200)
    table = stores.metrics_table(spark, str(tmp_path)).create()
    table.upsert(make_metrics_df(metric(old_window, 1, updated_at=NOW)))
    untouched = data_files(tmp_path)
    just_alive = metric("12:05", 3, updated_at=edge + timedelta(microseconds=1))
    table.upsert(make_metrics_df(metric("12:00", 2, updated_at=edge), just_alive))

    assert upkeep.expire_rows(table, "updated_at", NOW, timedelta(days=3)) == (1, 2)
    assert upkeep.expire_rows(table, "updated_at", NOW, timedelta(days=3)) == (0, 2)
    assert counts(table) == [1, 3]
    assert untouched < data_files(tmp_path) and len(data_files(tmp_path)) == 2


def test_segments_are_dropped_whole_ninety_days_after_they_closed(spark, tmp_path):
    first_kept = NOW - timedelta(days=90)
    log = stores.metrics_log(spark, str(tmp_path)).create()
    expired = metric(event_count=1, updated_at=first_kept - timedelta(microseconds=1))
    log.append(
        make_metrics_log_df(expired, metric(event_count=2, updated_at=first_kept))
    )
    before = data_files(tmp_path)
    assert upkeep.drop_partitions_through(log, upkeep.last_expired_segment(NOW)) == [
        "2026-07-01"
    ]
    assert counts(log) == [2]
    assert len(data_files(tmp_path)) == 1 and data_files(tmp_path) < before


@pytest.mark.parametrize("taken_ids", [(-4, 41), (0, 2**63 - 1), (-(2**63), 2**63 - 1)])
def test_a_bulk_load_gives_unused_ids_and_adds_nothing_the_second_time(
    spark, tmp_path, taken_ids
):
    log = stores.metrics_log(spark, str(tmp_path)).create()
    log.append(
        make_metrics_log_df(
            *(metric(region=None, doc_id=doc_id) for doc_id in taken_ids)
        )
    )
    store = make_metrics_df(
        *(metric(region=region) for region in ["unknown", *map(str, range(300))])
    )
    assert [upkeep.load_into_log(log, store) for _ in range(2)] == [300, 0]
    assert len(set(collect_rows(log.read(), "doc_id"))) == 302
    with pytest.raises(
        ValueError, match="updated_at: expected timestamp, found nothing"
    ):
        upkeep.load_into_log(log, store.drop("updated_at"))


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"event_count": [1.9]}, "event_count: expected bigint, found double"),
        ({"note": ["a 14th column"]}, "note: expected no such column"),
    ],
)
def test_a_bulk_load_checks_the_schema_as_it_is_stored(
    spark, tmp_path, change, complaint
):
    data = write_tables(tmp_path)
    store = make_arrow_table(METRICS, [metric()])
    columns = {**dict(zip(store.column_names, store.columns)), **change}
    pq.write_table(pa.table(columns), tmp_path / "metrics_store.parquet")
    with pytest.raises(ValueError, match=complaint):
        metric_jobs.metrics_log_bulk_load(spark, data)
    if "event_count" in change:
        with pytest.raises(ValueError, match=complaint):
            metric_jobs.metrics_downsample(spark, data)


def test_messages_are_folded_into_sessions_once_even_across_a_failure(
    spark, tmp_path, monkeypatch
):
    table = stores.session_table(spark, str(tmp_path / "sessions")).create()
    ledger = stores.message_ledger(spark, str(tmp_path / "ledger")).create()
    old = {"user_id": "u-1", "page_count": 5, "written_at": at("01:00")}
    table.upsert(
        make_df(
            SESSION_STORE, [{**old, "session_id": key} for key in ("s-1", "s-idle")]
        )
    )
    first = [message(view()), message(view())]

    def load(messages):
        return upkeep.load_sessions(table, ledger, make_messages_df(*messages), NOW)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "upsert", fail)
        load(first)
    assert [load(first), load(first), load([*first, message(purchase())])] == [1, 0, 1]
    assert collect_sorted_rows(
        table.read(), "session_id", "page_count", "purchase_count", "written_at"
    ) == [
        ("s-1", 7, 1, NOW),
        ("s-idle", 5, None, at("01:00")),
    ]


def test_merging_sessions_leaves_stored_files_alone_and_keeps_the_buckets(
    spark, tmp_path
):
    store = [
        {"user_id": f"u-{n}", "session_id": "s-1", "written_at": NOW} for n in range(20)
    ]

    def merge(*messages):
        data = write_tables(
            tmp_path / "in",
            session_store=store,
            topic_messages=add_topic_metadata(messages),
        )
        return sessions_merge(spark, data, output_dir=str(tmp_path / "out"))

    with session_settings(spark, {stores.USER_BUCKETS: "3"}):
        copied = set(merge().inputFiles())
    merged = merge(message(view()))
    assert len(copied) == 3 and copied < set(merged.inputFiles())
    assert merged.count() == 20 and len(merged.inputFiles()) == 4


def test_compacting_events_keeps_the_first_arrival_and_is_idempotent():
    resent = [view(record_id=1, ingest_ts=NOW), view(record_id=3), view(record_id=2)]
    once = upkeep.deduplicate_events(
        make_events_df(*resent, resent[2], view(page=None, record_id=4))
    )
    assert collect_sorted_rows(once, "record_id") == [(2,), (4,)]
    assert collect_sorted_rows(upkeep.deduplicate_events(once)) == collect_sorted_rows(
        once
    )


def test_a_backfill_reports_its_counts_and_can_be_run_again(spark, tmp_path):
    data = write_tables(
        tmp_path / "in",
        stored_events=stored(
            [view(region="us-east"), view(event_type=None), view(event_ts=None)]
        ),
        metrics_store=[
            metric("12:00", 9, updated_at=at("12:00", days=9000)),
            metric("12:05", 8),
        ],
    )
    for _ in range(2):
        table = metric_jobs.metrics_backfill(
            spark, data, output_dir=str(tmp_path / "out")
        )
        assert collect_sorted_rows(table, "event_count", "origin") == [
            (1, "backfill"),
            (8, "store"),
        ]
    figures = {"rejected_events": 2, "loaded_rows": 1, "total_rows": 2}
    assert reports(tmp_path / "out") == [figures, figures]


def test_a_backfill_counts_its_rejects_even_if_nothing_is_loaded(spark, tmp_path):
    rejects = stored([view(event_type="click"), view(event_ts=None)])
    data = write_tables(tmp_path / "in", stored_events=rejects)
    out = tmp_path / "out"
    assert metric_jobs.metrics_backfill(spark, data, output_dir=str(out)).isEmpty()
    assert reports(out) == [{"rejected_events": 2, "loaded_rows": 0, "total_rows": 0}]


def test_how_updates_are_cut_into_batches_does_not_matter(spark, datasets):
    one, many = (
        metric_jobs.metrics_upsert(spark, datasets["awkward"], batches=n)
        for n in (1, 4)
    )
    assert collect_sorted_rows(one) == collect_sorted_rows(many)


def test_a_second_expiry_run_removes_nothing(spark, tmp_path):
    store = [metric("12:00", updated_at=NOW - timedelta(days=90)), metric("12:05")]
    data = write_tables(tmp_path / "in", metrics_store=store)
    for _ in range(2):
        retention_jobs.metrics_row_expiry(spark, data, output_dir=str(tmp_path / "out"))
    assert reports(tmp_path / "out") == [
        {"expired_rows": 1, "kept_rows": 1},
        {"expired_rows": 0, "kept_rows": 1},
    ]


def test_a_batch_job_can_be_run_again_on_its_folder_even_after_a_crash(spark, tmp_path):
    out = tmp_path / "out"
    for sent in (1, 2):
        messages = add_topic_metadata([message(view())] * sent)
        data = write_tables(tmp_path / f"in{sent}", topic_messages=messages)
        panels = messages_to_dashboard(spark, data, output_dir=str(out))
        assert collect_rows(panels, "event_count") == [(sent,)] * 3
        (out / f"metrics_5min-{2 * sent}" / "_temporary").mkdir(parents=True)
        written = spark.read.parquet(
            latest_successful_output(spark, str(out / "metrics_5min"))
        )
        assert collect_rows(written, "event_count") == [(sent,)]


def test_a_reused_folder_follows_an_input_that_has_grown(spark, tmp_path):
    def run(job, *columns):
        return collect_rows(
            job(spark, data, output_dir=str(tmp_path / job.__name__)), *columns
        )

    for size in (1, 2):
        log = [metric(f"12:{n}0", event_type="purchase", doc_id=n) for n in range(size)]
        store = [
            {"user_id": "u-1", "session_id": f"s-{n}", "written_at": NOW}
            for n in range(size)
        ]
        data = write_tables(tmp_path / "in", metrics_log=log, session_store=store)
        assert len(run(metric_jobs.metrics_range_scan)) == size
        assert run(retention_jobs.log_segment_retention, "rows_after") == [(size,)]
        assert run(retention_jobs.session_row_expiry, "kept_sessions") == [(size,)]
        if size == 1:
            assert run(sessions_merge, "session_id") == [("s-0",)]
    with pytest.raises(ValueError, match="input has changed"):
        run(sessions_merge)


def test_scratch_space_lies_in_the_sessions_checkpoint_folder(spark):
    path = scratch_folder(spark, "label")
    assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert path != scratch_folder(spark, "label")


def test_a_function_releases_the_tables_that_its_result_does_not_read(spark):
    files = []

    @releases_scratch
    def build():
        first = materialize(spark.range(3, numPartitions=1))
        second = materialize(first.select(first.id + 1))
        files.extend([*first.inputFiles(), *second.inputFiles()])
        return second

    with scratch_scope():
        assert collect_sorted_rows(build()) == [(1,), (2,), (3,)]
        assert [Folder(spark, file).exists() for file in files] == [False, True]
    assert not Folder(spark, files[1]).exists()


def test_a_table_that_only_a_subquery_reads_is_not_released(spark):
    @releases_scratch
    def build():
        return spark.range(1).select(
            materialize(spark.range(3)).agg(F.max("id")).scalar()
        )

    assert collect_rows(build()) == [(2,)]


def test_an_iterative_job_keeps_only_its_newest_state(spark):
    iterations = Iterations(spark, "counting")
    first = iterations.advance(spark.range(3, numPartitions=1))
    [first_file] = first.inputFiles()
    second = iterations.advance(first.select(first.id + 1))
    assert collect_sorted_rows(second) == [(1,), (2,), (3,)]
    assert not Folder(spark, first_file).exists()


def test_a_scope_deletes_its_own_intermediate_tables_even_after_a_failure(spark):
    rows = spark.range(3, numPartitions=1)
    [before] = materialize(rows).inputFiles()
    with pytest.raises(OSError), scratch_scope():
        [inside] = materialize(rows).inputFiles()
        fail()
    [after] = materialize(rows).inputFiles()
    assert [Folder(spark, file).exists() for file in (before, inside, after)] == [
        True,
        False,
        True,
    ]
