"""Command-line interface for running batch jobs, streaming jobs and dashboard queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import shlex
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.times import DAY, SECOND, as_utc
from tallyflow.operators import live, search, series, sessions
from tallyflow.operators.funnels import Step
from tallyflow.operators.parameters import InvalidParameter
from tallyflow.operators.selection import valid
from tallyflow.operators.versions import get_latest_versions
from tallyflow.plans import catalog
from tallyflow.schemas import EVENT_TYPES, PAGEVIEW
from tallyflow.session import build_session
from tallyflow.sources import stores, topic
from tallyflow.sources.parquet import read_events, read_table
from tallyflow.sources.scratch import scratch_scope
from tallyflow.streaming import aggregator, journeys, runtime, windows
from tallyflow.streaming.progress import ProgressTable

Destination = tuple[str, str, dict[str, str]]

STREAMS = {
    "aggregator": aggregator.ingest,
    "event_archive": aggregator.event_archive,
    "live_snapshots": windows.live_snapshots,
    "late_revisions": windows.late_revisions,
    "bounded_lateness_counts": windows.bounded_lateness_counts,
    "deduplicated_metrics": windows.deduplicated_metrics,
    "sliding_error_rate": windows.sliding_error_rate,
    "duration_percentiles": windows.duration_percentiles,
    "top_pages": windows.top_pages,
    "user_sessions": journeys.user_sessions,
    "inactivity_sessions": journeys.inactivity_sessions,
    "checkout_outcomes": journeys.checkout_outcomes,
    "funnel_progress": journeys.funnel_progress,
}


def moment(text: str) -> datetime:
    """An ISO 8601 timestamp, in UTC unless it has an offset."""
    return as_utc(datetime.fromisoformat(text))


def days(text: str) -> timedelta:
    """A number of days."""
    return float(text) * DAY


def seconds(text: str) -> timedelta:
    """A number of seconds."""
    return float(text) * SECOND


def steps(text: str) -> list[Step]:
    """Comma-separated funnel steps; each is an event type or a page."""
    return [
        Step(name) if name in EVENT_TYPES else Step(PAGEVIEW, name)
        for name in text.split(",")
    ]


def setting(text: str) -> tuple[str, str]:
    """A NAME=VALUE pair."""
    name, value = text.split("=", 1)
    return name, value


def destination(text: str) -> Destination:
    """'OUTPUT FORMAT NAME=VALUE ...': also write that output through a Spark connector."""
    output_name, data_format, *sink_options = shlex.split(text)
    return output_name, data_format, dict(map(setting, sink_options))


# Maps each job keyword parameter to the function that parses its command-line value.
JOB_OPTIONS = {
    "output_dir": str,
    "index_dir": str,
    "log_dir": str,
    "archive_dir": str,
    "letters_dir": str,
    "now": moment,
    "cutoff": moment,
    "start": moment,
    "end": moment,
    "time_to_live": days,
    "event_type": str,
    "region": str,
    "steps": steps,
    "partitions": int,
    "batches": int,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyflow").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        with scratch_scope():
            _deliver(options.command(options), options)
    except InvalidParameter as exc:
        print(f"tallyflow: {exc}", file=sys.stderr)
        return 2
    return 0


def _deliver(result_df: DataFrame | None, options: argparse.Namespace) -> None:
    if result_df is None:
        return
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.orderBy(*result_df.columns[:2]).show(options.show, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *argument_adders: Callable,
        **option_types: Callable,
    ):
        """Add a subcommand whose `option_types` flags are forwarded as keyword arguments."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, passed_on=list(option_types))
        for add_arguments in argument_adders:
            add_arguments(subparser)
        for option, converter in option_types.items():
            help_text = None if converter in (str, int) else converter.__doc__
            subparser.add_argument(_to_cli_flag(option), type=converter, help=help_text)
        return subparser

    add_command("list", _list_jobs)
    describe_parser = add_command("describe", _describe_job)
    run_parser = add_command("run", _run_job, _add_table_arguments, **JOB_OPTIONS)
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=catalog.get_all_jobs(), metavar="JOB")

    add_command("stream", _run_stream, _add_stream_arguments)
    tidy_parser = add_command("tidy", _run_maintenance, now=moment, time_to_live=days)
    tidy_parser.add_argument(
        "--output-dir", required=True, help="where the aggregator keeps its tables"
    )

    filters = {"start": moment, "end": moment, "event_type": str, "region": str}
    chart_options = {"metric": str, "now": moment}
    add_command(
        "timeseries",
        _query_timeseries,
        _add_metrics_arguments,
        **chart_options,
        granularity=str,
        **filters,
    )
    add_command(
        "top-n",
        _query_top_n,
        _add_metrics_arguments,
        **chart_options,
        dimension=str,
        lookback=str,
        limit=int,
    )
    add_command("stats", _query_stats, _add_metrics_arguments, now=moment)
    add_command("snapshot", _query_snapshot, _add_metrics_arguments, now=moment)
    add_command(
        "search", _search_events, _add_table_arguments, **filters, limit=int
    ).add_argument("text")
    add_command(
        "sessions", _query_sessions, _add_table_arguments, now=moment
    ).add_argument("user_id")
    return parser


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=STREAMS, metavar="NAME", help=", ".join(STREAMS)
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folder", help="a folder in which Parquet files of messages appear"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    parser.add_argument(
        "--topic", default="events", help="the Kafka topic (default: events)"
    )
    repeatable_kwargs = {"action": "append", "default": []}
    parser.add_argument(
        "--source-option", type=setting, help="NAME=VALUE", **repeatable_kwargs
    )
    parser.add_argument(
        "--output-dir", required=True, help="for the tables and the checkpoints"
    )
    parser.add_argument(
        "--trigger", type=seconds, default=runtime.TRIGGER_INTERVAL, help="seconds"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop after the input that is there"
    )
    sink_kwargs = {"type": destination, "metavar": "DESTINATION", **repeatable_kwargs}
    parser.add_argument("--send", help=destination.__doc__, **sink_kwargs)
    parser.add_argument(
        "--try-send", help="like --send, but a failure is only logged", **sink_kwargs
    )


def _add_table_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    _add_result_arguments(parser)


def _add_metrics_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="the folder of the input tables, to read the log"
    )
    source_group.add_argument(
        "--table", help="a keyed metrics table that a job or stream wrote"
    )
    _add_result_arguments(parser)


def _add_result_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--result", help="write the rows to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=30, help="otherwise print this many"
    )


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for area in catalog.AREAS:
        print(area)
        for name, job in catalog.get_area_jobs(area).items():
            print(f"  {name}: {inspect.getdoc(job).splitlines()[0]}")


def _describe_job(options: argparse.Namespace) -> None:
    """Describe a job's inputs, outputs, return value and supported options."""
    job = catalog.get_all_jobs()[options.job]
    flags = [
        _to_cli_flag(name)
        for name in inspect.signature(job).parameters
        if name in JOB_OPTIONS
    ]
    print(f"{inspect.getdoc(job)}\n\nOptions: {', '.join(flags) or 'none'}")


def _run_job(options: argparse.Namespace) -> DataFrame:
    """Run a job over the input tables."""
    job = catalog.get_all_jobs()[options.job]
    job_kwargs = _provided_options(options)
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise InvalidParameter(name, f"{options.job} takes no {_to_cli_flag(name)}")
    return job(build_session(), options.data, **job_kwargs)


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job until it is stopped, recording micro-batch progress."""
    spark = build_session()
    source_options = dict(options.source_option)
    if options.kafka:
        messages = topic.read_kafka_stream(
            spark, options.kafka, options.topic, source_options
        )
    else:
        messages = topic.read_file_stream(spark, options.folder, source_options)
    outputs = STREAMS[options.name](messages, options.output_dir).outputs
    _attach_sinks(outputs, options.send, required=True)
    _attach_sinks(outputs, options.try_send, required=False)
    runtime.run(
        outputs,
        runtime.get_checkpoint_dir(options.output_dir),
        None if options.once else options.trigger,
        ProgressTable(spark, f"{options.output_dir}/batches", options.trigger).record,
    )


def _attach_sinks(
    outputs: Sequence[runtime.Output],
    destinations: Sequence[Destination],
    required: bool,
) -> None:
    outputs_by_name = {output.name: output for output in outputs if output.sinks}
    for name, data_format, sink_options in destinations:
        if name not in outputs_by_name:
            raise InvalidParameter(
                "send", f"the outputs to send are {list(outputs_by_name)}, not {name!r}"
            )
        transform = topic.to_kafka if data_format == "kafka" else None
        sink = runtime.connector_sink(data_format, sink_options, transform, required)
        outputs_by_name[name].sinks = [*outputs_by_name[name].sinks, sink]


def _run_maintenance(options: argparse.Namespace) -> None:
    """Expire and compact the stopped aggregator's tables, and print a JSON summary."""
    tables = aggregator.AggregatorTables.at(build_session(), options.output_dir)
    print(
        json.dumps(
            tables.tidy(**{"now": _resolve_now(options), **_provided_options(options)}),
            indent=2,
        )
    )


def _query_timeseries(options: argparse.Namespace) -> DataFrame:
    """Query the time series for one metric."""
    return series.timeseries(
        _read_metrics(build_session(), options), **_provided_options(options)
    )


def _query_top_n(options: argparse.Namespace) -> DataFrame:
    """Rank regions or event types by a metric."""
    return series.top_n(
        _read_metrics(build_session(), options), **_provided_options(options)
    )


def _query_stats(options: argparse.Namespace) -> DataFrame:
    """Show the recent total and latest metric rows for each event type."""
    return live.nested_stats(
        _read_metrics(build_session(), options), _resolve_now(options)
    )


def _query_snapshot(options: argparse.Namespace) -> DataFrame:
    """Show a snapshot of the live metrics."""
    return live.snapshot(_read_metrics(build_session(), options), _resolve_now(options))


def _search_events(options: argparse.Namespace) -> DataFrame:
    """Find the latest events that contain all the search terms."""
    events = valid(read_events(build_session(), options.data))
    return search.search_events(events, options.text, **_provided_options(options))


def _query_sessions(options: argparse.Namespace) -> DataFrame:
    """List a user's unexpired sessions."""
    sessions_df = read_table(build_session(), options.data, "session_store")
    return sessions.get_user_sessions(
        sessions_df, options.user_id, _resolve_now(options)
    )


def _read_metrics(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.table:
        return stores.metrics_table(spark, options.table).read()
    return get_latest_versions(read_table(spark, options.data, "metrics_log"))


def _provided_options(options: argparse.Namespace) -> dict[str, object]:
    values = {name: getattr(options, name) for name in options.passed_on}
    return {name: value for name, value in values.items() if value is not None}


def _resolve_now(options: argparse.Namespace) -> datetime:
    return options.now or datetime.now(timezone.utc)


def _to_cli_flag(option: str) -> str:
    return "--" + option.replace("_", "-")
