"""Tests for message decoding, validation and encoding. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyflow.functions.events import region_key
from tallyflow.functions.payloads import explode_field_types
from tallyflow.functions.times import format_time, parse_time
from tallyflow.operators import codec
from tallyflow.plans.dashboard.jobs import live_history
from tallyflow.plans.ingest import jobs
from tallyflow.schemas import EVENT_DETAILS
from tallyflow.sources import topic
from tests.builders import (
    NOW,
    at,
    error,
    make_events_df,
    make_df_from_ddl,
    collect_rows,
    message,
    make_messages_df,
    add_sequence_numbers,
    add_topic_metadata,
    purchase,
    reports,
    collect_sorted_rows,
    view,
    write_tables,
)
from tests.comparison import query_rows

VALID_PAYLOAD = '{"event_type": "pageview", "timestamp": "2026-09-29T12:00:00Z"}'


def decode(payloads, *columns):
    values = [text.encode() if isinstance(text, str) else text for text in payloads]
    return collect_rows(
        codec.decode_messages(make_messages_df(*map(message, values))), *columns
    )


def test_assigns_first_matching_reject_reason():
    reasons = {
        VALID_PAYLOAD: None,
        f" \n{VALID_PAYLOAD}\t": None,
        VALID_PAYLOAD.replace(
            "}", ', "duration_ms": "slow", "extra": {"a": 1, "a": 2}}'
        ): None,
        None: "malformed_json",
        "": "malformed_json",
        "null": "malformed_json",
        f"[{VALID_PAYLOAD}]": "malformed_json",
        f"{VALID_PAYLOAD} trailing": "malformed_json",
        f"{VALID_PAYLOAD}{VALID_PAYLOAD}": "malformed_json",
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "malformed_json",
        f"{VALID_PAYLOAD}]}}": "malformed_json",
        f'{VALID_PAYLOAD},null],"x":[1': "malformed_json",
        f'{VALID_PAYLOAD},{VALID_PAYLOAD}],"x":[1': "malformed_json",
        f'null],"framed_values":[{VALID_PAYLOAD},{VALID_PAYLOAD}': "malformed_json",
        VALID_PAYLOAD[:-1]: "malformed_json",
        VALID_PAYLOAD.replace('"', "'"): "malformed_json",
        VALID_PAYLOAD.encode().replace(b"page", b"\xff"): "malformed_json",
        "{}": "missing_event_type",
        VALID_PAYLOAD.replace('"pageview"', "null"): "missing_event_type",
        VALID_PAYLOAD.replace("event_type", "Event_Type"): "missing_event_type",
        VALID_PAYLOAD.replace("pageview", "Pageview"): "unknown_event_type",
        '{"event_type": ""}': "unknown_event_type",
        '{"event_type": "purchase"}': "bad_timestamp",
        '{"event_type": "purchase", "timestamp": 1790000000}': "bad_timestamp",
    }
    assert decode(reasons, "reject_reason") == [
        (reason,) for reason in reasons.values()
    ]


def test_jobs_reject_json_injection_that_closes_parser_wrapper(spark, tmp_path):
    injection_payload = f'{VALID_PAYLOAD},null],"x":[1'
    data_dir = write_tables(
        tmp_path,
        topic_messages=add_topic_metadata([message(injection_payload.encode())]),
        dead_letters=[{"letter_id": 1, "payload": injection_payload, "queued_at": NOW}],
        live_frames=[
            {
                "frame_id": 1,
                "connection_id": 1,
                "received_at": NOW,
                "payload": injection_payload,
            }
        ],
    )
    assert collect_rows(
        jobs.parse_events(spark, data_dir), "event_type", "event_ts"
    ) == [(None, None)]
    assert collect_rows(jobs.dead_letter_triage(spark, data_dir), "cause") == [
        ("unreadable",)
    ]
    for job in (jobs.payload_field_census, jobs.dead_letter_replay, live_history):
        assert job(spark, data_dir).isEmpty()


def test_numeric_type_mismatch_nulls_only_affected_field():
    cases = {
        "12": (12, 12.0),
        "-2147483648": (-(2**31), -(2.0**31)),
        "2147483648": (None, 2.0**31),
        "1" + "0" * 30: (None, 1e30),
        "12.0": (None, 12.0),
        "1e2": (None, 100.0),
        '"12"': (None, None),
        '"NaN"': (None, None),
        "true": (None, None),
        "[12]": (None, None),
        '{"a": 1, "a": 2}': (None, None),
        "null": (None, None),
    }
    payloads = [
        f'{{"duration_ms": {n}, "amount_usd": {n}, "page": "/"}}' for n in cases
    ]
    actual = decode(payloads, "duration_ms", "amount_usd", "page")
    assert actual == [(*values, "/") for values in cases.values()]


def test_string_fields_preserve_strings_and_serialize_other_values():
    payload = r'{"user_id": 40034, "page": " /café\n", "region": {"a" : [1, true]}}'
    assert decode([payload], "user_id", "page", "region") == [
        ("40034", " /café\n", '{"a":[1,true]}')
    ]


def test_duplicate_json_key_uses_last_value_even_if_invalid():
    payload = '{"page": "/a", "duration_ms": 1, "page": null, "duration_ms": "x", "region": 1, '
    assert decode([payload + '"region": "b"}'], "page", "duration_ms", "region") == [
        (None, None, "b")
    ]


def test_decoding_matches_stdlib_json_on_fuzzed_payloads():
    rng = Random(1)
    base_payload = r'{"page": "/a\"bé", "duration_ms": 120, "x": [1, {"y": null}], "amount_usd": 2.5}'
    payloads = []
    for _ in range(4000):
        text = list(base_payload)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text[position : position + rng.randint(0, 2)] = rng.choice(
                ["", *"{}[]\",:\\ \t0.-e'"]
            )
        payloads.append("".join(text))

    def decode_with_stdlib(text):
        try:
            fields = json.loads(text)
        except ValueError:
            fields = None
        if not isinstance(fields, dict):
            return ("malformed_json", None, None, None)
        page, duration, amount = map(fields.get, ("page", "duration_ms", "amount_usd"))
        return (
            "missing_event_type",
            page,
            duration if type(duration) is int else None,
            float(amount) if type(amount) in (int, float) else None,
        )

    actual = decode(payloads, "reject_reason", "page", "duration_ms", "amount_usd")
    assert [
        (text, row)
        for text, row in zip(payloads, actual)
        if row != decode_with_stdlib(text)
    ] == []


def test_prefilter_keeps_messages_with_escaped_values():
    page_literals = ['"/cart"', r'"\/cart"', r'"/\u0063art"', '"/cart/2"', '"/about"']
    payloads = [
        VALID_PAYLOAD.replace("}", f', "page": {page}}}').encode()
        for page in page_literals
    ]
    events_df = codec.accepted_events(
        make_messages_df(*map(message, payloads)), mentioning=["/cart"]
    )
    assert collect_rows(events_df, "page") == [("/cart",)] * 3


def test_parse_time_accepts_only_full_iso_timestamps():
    noon = at("12:00")
    cases = {
        "2026-09-29T12:00:00": noon,
        "2026-09-29 12:00:00Z": noon,
        "2026-09-29T14:00:00+02:00": noon,
        "2026-09-29T05:00:00.000-07:00": noon,
        "2026-09-29T12:00:00.123456789": at("12:00:00.123456"),
        **dict.fromkeys(
            ["2026", "2026-09-29", "12:00:00", "2026-09-29T12:00", "1790000000000"]
        ),
        **dict.fromkeys(
            ["2026-02-30T00:00:00", "2026-09-29T24:00:00", "2026-09-29T12:00:60"]
        ),
        **dict.fromkeys(
            [" 2026-09-29T12:00:00", "2026-09-29T12:00:00\n", "0000-01-01T00:00:00"]
        ),
        **dict.fromkeys(
            ["2026-09-29T12:00:00+0200", "2026-09-29T12:00:00+25:00", "", None]
        ),
    }
    df = make_df_from_ddl("text string", *((text,) for text in cases))
    assert collect_rows(df.select(parse_time(F.col("text")))) == [
        (time,) for time in cases.values()
    ]


def test_format_time_uses_utc_and_truncates_to_milliseconds():
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    df = make_df_from_ddl(
        "time timestamp", (at("08:05:00.120999"),), (before_epoch,), (None,)
    )
    assert collect_rows(df.select(format_time("time"))) == [
        ("2026-09-29T08:05:00.120+00:00",),
        ("1969-12-31T23:59:59.999+00:00",),
        (None,),
    ]


def test_region_key_uses_service_for_errors_and_defaults_to_unknown():
    events_df = make_events_df(
        view(),
        view(region=""),
        purchase(),
        error(region="eu-west"),
        error(service=None),
    )
    keys = [key for (key,) in collect_rows(events_df.select(region_key()))]
    assert keys == ["unknown", "", "us-east", "api-gateway", "unknown"]


def test_field_types_use_last_top_level_occurrence():
    text = r'{"a": "{", "a": 1e999, "b": {"c": 1, "c": 2}, "": "true", "d\"": [], "e": null}'
    fields_df = explode_field_types(
        make_df_from_ddl("text string", (text,), ("[1]",)), F.col("text")
    )
    assert collect_sorted_rows(fields_df, "field_name", "json_type") == [
        ("", "string"),
        ("a", "number"),
        ("b", "object"),
        ('d"', "array"),
        ("e", "null"),
    ]


def test_parses_long_escaped_string_without_truncation():
    trace = 'at frame("x")\n' * 50_000
    payload = json.dumps({"message": trace})
    assert decode([payload], "message") == [(trace,)]
    fields_df = explode_field_types(
        make_df_from_ddl("text string", (payload,)), F.col("text")
    )
    assert collect_rows(fields_df, "json_type") == [("string",)]


def test_dead_letter_preserves_raw_bytes_and_parsed_fields():
    raw = b'{"event_type": "click", "page": "/", "duration_ms": "slow"}'
    dead_letters_df = codec.rejected_messages(
        codec.decode_messages(make_messages_df(message(raw)))
    )
    [(actual_raw, key, value)] = collect_rows(
        dead_letters_df, "raw", "msg_key", "msg_value"
    )
    assert (actual_raw, key) == (raw, None)
    assert json.loads(value) == {
        "event_type": "click",
        "page": "/",
        "ingest_ts": "2026-09-29T12:00:00.000+00:00",
    }


def test_partitions_valid_events_by_type_and_quarantines_invalid_messages(
    spark, tmp_path
):
    messages = add_topic_metadata(
        [message(view()), message(purchase()), message(b"{oops"), message(b"{}")]
    )
    data_dir = write_tables(tmp_path / "in", topic_messages=messages)
    output_dir = tmp_path / "out"
    events_df = jobs.valid_events(spark, data_dir, output_dir=str(output_dir))
    assert collect_sorted_rows(events_df, "message_id") == [(1,), (2,)]
    partition_dirs = sorted(
        path.name for path in (output_dir / "messages" / "outcome=valid").iterdir()
    )
    assert partition_dirs == ["kind=pageview", "kind=purchase"]
    quarantine_df = spark.read.parquet(
        str(output_dir / "messages" / "outcome=quarantined")
    )
    assert collect_sorted_rows(quarantine_df, "raw", "reject_reason") == [
        (b"{oops", "malformed_json"),
        (b"{}", "missing_event_type"),
    ]
    assert [
        (report["valid"], report["rejected"]) for report in reports(output_dir)
    ] == [(2, 2)]


def test_published_messages_decode_to_stored_events(spark, datasets, tmp_path):
    data_dir = datasets["awkward"]
    published = collect_rows(
        jobs.publish_events(spark, data_dir, output_dir=str(tmp_path))
    )
    columns = ["event_type", *EVENT_DETAILS.names]
    records = query_rows(
        data_dir,
        f"SELECT record_id, event_ts, {', '.join(columns)} FROM accepted_records",
    )
    assert sorted(row[0] for row in published) == sorted(row[0] for row in records)

    records_by_id = {record_id: rest for record_id, *rest in records}
    partition_by_key = {}
    for record_id, key, time_text, value, partition in published:
        time, *values = records_by_id[record_id]
        fields = {
            name: value for name, value in zip(columns, values) if value is not None
        }
        assert time_text == time.isoformat(timespec="milliseconds")
        assert json.loads(value) == {**fields, "timestamp": time_text}
        assert key == fields.get(
            "service" if values[0] == "system_error" else "user_id"
        )
        assert key is None or partition_by_key.setdefault(key, partition) == partition

    partition_dirs = sorted(Path(tmp_path, "topic").glob("topic_partition=*"))
    assert len(partition_dirs) == 3
    for partition_dir in partition_dirs:
        files = sorted(partition_dir.glob("*.parquet"))
        times = [
            time
            for file in files
            for time in pq.read_table(file)["event_ts"].to_pylist()
        ]
        assert times == sorted(times)


def test_repeated_dead_letter_replay_publishes_only_new_messages(spark, tmp_path):
    wrong_case = VALID_PAYLOAD.replace("pageview", " PageView ")
    missing_timestamp = '{"event_type": "purchase", "amount_usd": 2, "ingest_ts": "2026-09-29T13:00:00Z"}'

    def replay(run_name, payloads):
        dead_letters = add_sequence_numbers(
            [{"payload": text, "queued_at": NOW} for text in payloads], "letter_id"
        )
        data_dir = write_tables(tmp_path / run_name, dead_letters=dead_letters)
        replayed_df = jobs.dead_letter_replay(
            spark, data_dir, output_dir=str(tmp_path / "out")
        )
        return collect_sorted_rows(
            replayed_df, "letter_id", "event_type", "time_source"
        )

    assert replay("first", [wrong_case, wrong_case, "{oops"]) == [
        (1, "pageview", "timestamp")
    ]
    assert replay(
        "second", [wrong_case, wrong_case, "{oops", wrong_case, missing_timestamp]
    ) == [
        (1, "pageview", "timestamp"),
        (5, "purchase", "ingest_ts"),
    ]
    assert reports(tmp_path / "out") == [
        {"published": 1, "beyond_repair": 1},
        {"published": 1, "beyond_repair": 0},
    ]


def test_converts_kafka_records_to_messages_with_distinct_ids():
    records_df = make_df_from_ddl(
        "key binary, value binary, partition int, offset long, timestamp timestamp",
        (b"k", b"v", 0, 7, NOW),
        (None, b"w", 1, 7, NOW),
    )
    messages_df = topic.kafka_records_to_messages(records_df)
    assert collect_sorted_rows(messages_df) == [
        (7, 0, 7, b"k", b"v", NOW),
        (2**48 + 7, 1, 7, None, b"w", NOW),
    ]
    assert collect_sorted_rows(topic.to_kafka(messages_df), "key", "value") == [
        (None, b"w"),
        (b"k", b"v"),
    ]
