"""End-to-end CLI tests, from argument parsing to printed or written output."""

from __future__ import annotations

import inspect
import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyflow import cli
from tallyflow.plans.catalog import get_all_jobs
from tallyflow.schemas import TOPIC_MESSAGES
from tests.builders import (
    NOW,
    make_arrow_table,
    error,
    message,
    add_topic_metadata,
    purchase,
    collect_sorted_rows,
    stored,
    view,
    write_tables,
)


def test_every_job_is_listed_and_its_parameters_have_cli_options(capsys):
    assert cli.main(["list"]) == 0
    listing = capsys.readouterr().out
    for name, job in get_all_jobs().items():
        assert f"  {name}: " in listing
        assert (
            set(list(inspect.signature(job).parameters)[2:]) <= cli.JOB_OPTIONS.keys()
        )


def test_readme_matches_job_docstrings():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in get_all_jobs().items():
        assert f"| `{name}` | {inspect.getdoc(job).splitlines()[0]} |" in readme


def test_describe_prints_job_options(capsys):
    assert cli.main(["describe", "metrics_row_expiry"]) == 0
    assert "Options: --output-dir, --now, --time-to-live" in capsys.readouterr().out


def test_run_passes_job_parameters_and_writes_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", stored_events=stored([view("11:00", "/a"), purchase()])
    )
    result_path = str(tmp_path / "result")
    arguments = [
        "--data",
        data_dir,
        "--steps",
        "/a,purchase,/b",
        "--result",
        result_path,
    ]
    assert cli.main(["run", "conversion_funnel", *arguments]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(result_path), "step", "user_count"
    ) == [(1, 1), (2, 1), (3, 0)]


def test_streaming_output_serves_dashboard_queries_until_rows_expire(tmp_path, capsys):
    input_dir = tmp_path / "topic"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    messages = add_topic_metadata(
        [message(purchase("12:00", 12.5)), message(purchase("12:01", 30.0))]
    )
    pq.write_table(
        make_arrow_table(TOPIC_MESSAGES, messages), input_dir / "first.parquet"
    )
    stream_args = ["--folder", str(input_dir), "--output-dir", str(output_dir)]
    assert cli.main(["stream", "aggregator", *stream_args, "--once"]) == 0

    table_args = [
        "--table",
        str(output_dir / "metrics_5min"),
        "--now",
        "2026-09-29T12:05",
    ]
    metric_args = ["--metric", "purchase_total_usd"]
    for query_args in (
        ["timeseries", *metric_args],
        ["top-n", *metric_args],
        ["stats"],
        ["snapshot"],
    ):
        assert cli.main([*query_args, *table_args]) == 0
        assert "42.5" in capsys.readouterr().out

    assert (
        cli.main(["tidy", "--output-dir", str(output_dir), "--now", "2999-01-01"]) == 0
    )
    report = json.loads(capsys.readouterr().out)
    assert (
        report["metrics_5min"]
        == report["metrics_15min"]
        == {"expired_rows": 1, "kept_rows": 0}
    )
    assert len(report["dropped_segments"]) == 1
    assert report["unused_paths"] and all(map(os.path.exists, report["unused_paths"]))
    assert cli.main(["snapshot", *table_args]) == 0
    assert "42.5" not in capsys.readouterr().out


def test_stream_writes_to_connectors_and_tolerates_optional_sink_failures(
    spark, tmp_path
):
    input_dir = tmp_path / "topic"
    sink_dir = tmp_path / "copy"
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table(TOPIC_MESSAGES, add_topic_metadata([message(view())])),
        input_dir / "1.parquet",
    )
    job_args = [
        "stream",
        "aggregator",
        "--folder",
        str(input_dir),
        "--output-dir",
        str(tmp_path / "out"),
    ]
    sink_args = [
        "--send",
        f"metrics_5min orc path={sink_dir}",
        "--try-send",
        "metrics_5min absent",
    ]
    assert cli.main([*job_args, "--once", *sink_args]) == 0
    assert collect_sorted_rows(
        spark.read.orc(str(sink_dir)), "event_type", "event_count"
    ) == [("pageview", 1)]
    assert cli.main([*job_args, "--once", "--send", "metrics_7min orc"]) == 2


@pytest.mark.parametrize(
    ("question", "answer"),
    [
        (["search", "shard failed"], "FAILED"),
        (["sessions", "u-1", "--now", "2026-09-30"], "s-77"),
    ],
)
def test_event_and_session_queries_print_matching_rows(
    tmp_path, capsys, question, answer
):
    data_dir = write_tables(
        tmp_path,
        stored_events=stored([error(message="shard 3 FAILED")]),
        session_store=[{"user_id": "u-1", "session_id": "s-77", "written_at": NOW}],
    )
    assert cli.main([*question, "--data", data_dir]) == 0
    assert answer in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["timeseries", "--granularity", "2m"],
            "granularity must be one of 5m, 15m, 1h, 1d",
        ),
        (["run", "top_pages", "--now", "2026-09-30"], "top_pages takes no --now"),
    ],
)
def test_invalid_parameter_exits_with_error_message(
    datasets, capsys, arguments, complaint
):
    assert cli.main([*arguments, "--data", datasets["empty"]]) == 2
    assert complaint in capsys.readouterr().err
