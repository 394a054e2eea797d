"""Tests for batch jobs that read streaming output. The malformed payloads are synthetic."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyflow.operators import codec, requests, rollups
from tallyflow.operators.selection import valid
from tallyflow.operators.skew import HOT_KEY_MIN_ROWS
from tallyflow.plans.dashboard import jobs as dashboard
from tallyflow.plans.ingest import jobs as ingest
from tallyflow.plans.journeys import jobs as journeys
from tallyflow.plans.streams import jobs as streams
from tallyflow.plans.workflows import jobs
from tallyflow.session import session_settings
from tallyflow.sources.parquet import INPUT_TABLES, read_events, read_table
from tests.builders import (
    make_arrow_table,
    at,
    collect_rows,
    message,
    add_sequence_numbers,
    add_topic_metadata,
    get_physical_plan,
    purchase,
    collect_sorted_rows,
    stored,
    view,
    write_tables,
)
from tests.comparison import assert_same_table

pytestmark = pytest.mark.usefixtures("few_state_partitions")

MESSAGES = [
    message(view("12:00", "/products")),
    message(purchase(event_type=" Purchase")),
    message(view("12:01", "/cart")),
    message(b"{oops"),
]
REQUESTS = add_sequence_numbers(
    [
        {"endpoint": endpoint, "requested_at": at("12:05"), "search_text": "cart"}
        for endpoint in ("timeseries", "top_n", "search")
    ],
    "request_id",
)


def test_batch_jobs_read_streaming_log_archive_and_dead_letters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        topic_messages=add_topic_metadata(MESSAGES),
        dashboard_requests=REQUESTS,
    )
    streams.streaming_aggregator(spark, data_dir, output_dir=f"{tmp_path}/ingest")
    streams.stream_event_archive(spark, data_dir, output_dir=f"{tmp_path}/archiver")

    log_kwargs = {"log_dir": f"{tmp_path}/ingest/metrics_log"}
    for job in (dashboard.serve_timeseries_requests, dashboard.serve_top_n_requests):
        assert collect_rows(job(spark, data_dir, **log_kwargs), "metric_value") == [
            (2,)
        ]

    archive_kwargs = {"archive_dir": f"{tmp_path}/archiver/event_archive"}
    assert collect_rows(
        dashboard.event_search(spark, data_dir, **archive_kwargs), "record_id"
    ) == [(3,)]
    assert collect_rows(
        journeys.user_sessions(spark, data_dir, **archive_kwargs), "page_count"
    ) == [(2,)]
    funnel_df = journeys.conversion_funnel(spark, data_dir, **archive_kwargs)
    assert collect_rows(funnel_df, "user_count") == [(1,), (1,), (0,), (0,)]

    dead_letter_kwargs = {"letters_dir": f"{tmp_path}/ingest/dead_letters"}
    causes = collect_sorted_rows(
        ingest.dead_letter_triage(spark, data_dir, **dead_letter_kwargs), "cause"
    )
    assert causes == [("unknown_event_type",), ("unreadable",)]
    replayed_df = ingest.dead_letter_replay(spark, data_dir, **dead_letter_kwargs)
    assert collect_rows(replayed_df, "letter_id", "event_type") == [(2, "purchase")]


@pytest.mark.parametrize("dataset", ["sf0.01", "empty"])
def test_streaming_dashboard_results_match_batch_results(spark, datasets, dataset):
    data_dir = datasets[dataset]
    columns = rollups.METRIC_INPUTS
    topic_events_df = codec.accepted_events(
        read_table(spark, data_dir, "topic_messages")
    ).select(*columns)
    events_df = topic_events_df.union(
        valid(read_events(spark, data_dir)).select(*columns)
    )
    requests_df = read_table(spark, data_dir, "dashboard_requests")
    metrics_df = rollups.window_metrics(events_df)

    results = jobs.stream_to_dashboard_answers(spark, data_dir).toArrow()
    handlers = {
        "timeseries": requests.answer_timeseries,
        "top_n": requests.answer_top_n,
    }
    for endpoint, handler in handlers.items():
        expected = handler(requests_df, metrics_df).toArrow()
        actual = results.filter(pc.field("endpoint") == endpoint)
        assert_same_table(actual.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (jobs.stream_to_dashboard_answers, ["metric_value"], [(3,), (3,)]),
        (jobs.live_archive_search, ["origin", "source_id"], [("stream", 3)]),
        (jobs.live_archive_journeys, ["page_count", "furthest_step"], [(3, 3)]),
        (
            jobs.dead_letter_recovery,
            ["event_count", "recovered_count"],
            [(1, 1), (2, 0)],
        ),
    ],
)
def test_workflow_resumes_with_new_topic_messages(
    spark, tmp_path, job, columns, expected
):
    def write_part_file(table_name, rows, part_index=0):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(INPUT_TABLES[table_name], rows),
            table_dir / f"{part_index}.parquet",
        )

    write_part_file("stored_events", stored([view("12:02", "/checkout")]))
    write_part_file("dashboard_requests", REQUESTS)
    messages = add_topic_metadata([*MESSAGES, MESSAGES[1]])
    for part_index, rows in enumerate([messages[:2], messages[2:]]):
        write_part_file("topic_messages", rows, part_index)
        result_df = job(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
    assert collect_sorted_rows(result_df, *columns) == expected


@pytest.mark.parametrize("hot_rows", ["50", "10000"])
def test_journeys_and_funnel_are_computed_in_single_pass(spark, tmp_path, hot_rows):
    def make_funnel_views(**fields):
        pages = {"12:00": "/products", "12:01": "/cart", "12:02": "/checkout"}
        return [view(time, page, **fields) for time, page in pages.items()]

    historical_events = stored(
        [
            *make_funnel_views(session_id=""),
            *(view(f"13:{minute:02d}", "/cart", session_id="") for minute in range(60)),
            view("09:00", None, session_id=None),
            *make_funnel_views(user_id="", session_id=None),
            *make_funnel_views(user_id=None),
            view("10:00", user_id="u-2", session_id=None),
            view("11:00", user_id="u-3"),
        ]
    )
    live_events = [
        *[purchase("12:03", session_id="")] * 2,
        purchase("12:04", None, user_id=""),
    ]
    data_dir = write_tables(
        tmp_path,
        stored_events=historical_events * 2,
        topic_messages=add_topic_metadata([*map(message, live_events)]),
    )
    with session_settings(spark, {HOT_KEY_MIN_ROWS: hot_rows}):
        result_df = jobs.live_archive_journeys(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )

    assert collect_sorted_rows(result_df) == [
        ("", at("12:00"), at("12:04"), 1, 0, 1, 0.0, 4, 0),
        ("u-1", at("09:00"), at("13:59"), 1, 63, 2, 20.0, 4, 1),
        ("u-2", at("10:00"), at("10:00"), 0, 0, 0, 0.0, 0, 0),
        ("u-3", at("11:00"), at("11:00"), 1, 1, 0, 0.0, 0, 0),
    ]
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/out/funnel"), "user_count")
        == [(2,)] * 4
    )
    assert not any("/archive/" in path for path in result_df.inputFiles())
    plan = get_physical_plan(result_df.select("*"))
    assert "Window" not in plan and plan.count("Exchange") == 1
