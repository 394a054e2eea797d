"""Small input tables with ties, boundary timestamps, nulls, duplicates and one skewed user key.

All values are synthetic, including the malformed payloads.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from random import Random

from tests.builders import NOW, metric, add_sequence_numbers

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = ["", " ", "café", "café", "￮", "\U0001f600"]
EVENT_TYPES = (
    ["pageview"] * 11 + ["purchase"] * 6 + ["system_error"] * 3 + ["Pageview", "", None]
)
USERS = (
    ["u-hot"] * 8 + [f"u-{number}" for number in range(12)] + ["guest", "", "U-1", None]
)
SESSIONS = ["s-a"] * 4 + ["s-b", "s-c", "none", "", None]
PAGES = ["/products", "/cart", "/checkout"] * 4 + [
    "/",
    "/products/",
    "/products/a",
    "/products/b",
]
PAGES += ["/Cart", "/￮", "/\U0001f600", "", None]
ITEMS = [None, "", "unknown", "item-1\n", *(f"item-{number}" for number in range(14))]
REGIONS = [
    "us-east",
    "us-east",
    "eu-west",
    "unknown",
    "US-EAST",
    None,
    None,
    None,
    *EDGE_CASE_STRINGS,
]
ERROR_MESSAGES = [
    "Shard 12 failed",
    "shard  7\tFAILED ",
    "\n \r\n second line 3\nthird",
    "索引 3 の",
    "",
]
ERROR_MESSAGES += ["accès refusé", 'say "no"\\', " \t", None]
MALFORMED_VALUES = [None, b"", b"null", b"[{}]", b'"text"', b"{}"]
MALFORMED_VALUES += [b'{"event_type": "pa', b"\xff\xfe{}"]
EXTREME_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
    datetime(2020, 1, 1, tzinfo=timezone.utc),
    datetime(2031, 3, 9, 11, 20, tzinfo=timezone.utc),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, deterministically for a given `seed`."""
    rng = Random(seed)
    metrics_log = [_random_metric_row(rng) for _ in range(700)]
    return {
        "stored_events": _random_stored_events(rng),
        "topic_messages": _random_topic_messages(rng),
        "dead_letters": add_sequence_numbers(
            [_random_dead_letter(rng) for _ in range(80)] * 2, "letter_id"
        ),
        "metrics_log": add_sequence_numbers(metrics_log, "doc_id", first=-50),
        "metrics_store": _random_metrics_store(rng, metrics_log),
        "session_store": _random_session_store(rng),
        "live_frames": add_sequence_numbers(
            [_random_live_frame(rng) for _ in range(400)], "frame_id"
        ),
        "dashboard_requests": add_sequence_numbers(_random_requests(rng), "request_id"),
    }


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp, usually within a tick of a minute, window, visit, day or week boundary."""
    if rng.random() < 0.02:
        return rng.choice(EXTREME_TIMESTAMPS)
    days = rng.choice([0, 0, 0, 0, 1, 1, 2, 3, 7, 9, 27, 28])
    minutes = rng.choice([-5, 0, 0, 0.5, 1, 5, 9, 10, 11, 15, 40, 70, 100, 135])
    return NOW - days * DAY - minutes * MINUTE + rng.choice([-1, 0, 0, 0, 1]) * TICK


def _event(rng: Random) -> dict:
    """Generate a random event that includes the fields of every event type."""
    user = rng.choice(USERS)
    user_sessions = [f"s-{user}", "none", None]
    return {
        "event_type": rng.choice(EVENT_TYPES),
        "user_id": user,
        "session_id": rng.choice(SESSIONS if rng.random() < 0.02 else user_sessions),
        "page": rng.choice(PAGES),
        "duration_ms": rng.choice(
            [None, -5, 0, 1, 700, 700, 300_000, 300_001, 2**31 - 1]
        ),
        "item_id": rng.choice(ITEMS),
        "amount_usd": rng.choice([None, -2.5, 0.0, 0.25, 10.0, 10.0, 99.75, 10_000.0]),
        "region": rng.choice(REGIONS),
        "service": rng.choice(
            ["auth-svc", "auth-svc", "auth-svc", "Auth-Svc", "unknown", None]
        ),
        "error_code": rng.choice([None, 399, 400, 599, 600]),
        "message": rng.choice(ERROR_MESSAGES),
        "severity": rng.choice(
            ["info", "warning", "error", "critical", "CRITICAL", None]
        ),
    }


def _random_stored_events(rng: Random) -> list[dict]:
    events = [
        {
            **_event(rng),
            "event_ts": None if rng.random() < 0.02 else _random_timestamp(rng),
        }
        for _ in range(900)
    ]
    with_duplicates = events + rng.sample(events, 60)
    ingested = [
        {**row, "ingest_ts": NOW - rng.randrange(4) * DAY} for row in with_duplicates
    ]
    records = add_sequence_numbers(ingested, "record_id", first=-20)
    with_replays = records + rng.sample(records, 40) + [records[0]] * 100
    rng.shuffle(with_replays)
    return with_replays


def _random_raw_timestamp(rng: Random, event_ts: datetime) -> object:
    non_utc_ts = event_ts.astimezone(timezone(rng.choice([-7 * HOUR, 5.5 * HOUR])))
    valid_values = [
        event_ts.isoformat(),
        non_utc_ts.isoformat(),
        event_ts.replace(tzinfo=None).isoformat(" "),
    ]
    invalid_values = [None, "", "2026-02-30T00:00:00Z", "2026-09-29", 1_790_000_000]
    return rng.choice(invalid_values if rng.random() < 0.05 else valid_values)


def _random_payload(rng: Random, event_ts: datetime) -> dict:
    fields = {**_event(rng), "timestamp": _random_raw_timestamp(rng, event_ts)}
    if rng.random() < 0.1:
        name = rng.choice(["duration_ms", "amount_usd", "user_id", "Region", "a.b"])
        fields[name] = rng.choice(["12", 2**31, 1.5, True, [1], {"page": "/inner"}])
    return {
        name: value
        for name, value in fields.items()
        if value is not None or rng.random() < 0.3
    }


def _random_topic_messages(rng: Random) -> list[dict]:
    delays = [0 * TICK] * 12 + [
        1500 * TICK,
        -1500 * TICK,
        10 * MINUTE,
        -5 * MINUTE,
        -6 * MINUTE,
    ]
    delays += [HOUR, -HOUR, HOUR + TICK, DAY, -DAY, DAY + TICK]
    messages = []
    for _ in range(900):
        event_ts = _random_timestamp(rng)
        value = json.dumps(
            _random_payload(rng, event_ts), ensure_ascii=rng.random() < 0.5
        ).encode()
        messages.append(
            {
                "msg_key": rng.choice([None, b"", b"hot", b"hot", b"\xff", b"\x01"]),
                "msg_value": (
                    rng.choice(MALFORMED_VALUES) if rng.random() < 0.05 else value
                ),
                "ingest_ts": (
                    NOW
                    if event_ts in EXTREME_TIMESTAMPS
                    else event_ts + rng.choice(delays)
                ),
            }
        )
    messages += [{**row, "ingest_ts": NOW} for row in rng.sample(messages, 120)]
    offsets = {0: 10, 1: 2**40, 2: 0}
    for row in messages:
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 10 + [2, 40_000])
        row.update(topic_partition=partition, topic_offset=offsets[partition])
    messages.append({"topic_partition": 7, "topic_offset": 5, "ingest_ts": NOW})
    return add_sequence_numbers(messages, "message_id")


def _random_dead_letter(rng: Random) -> dict:
    ingest_fields = {
        "ingest_ts": rng.choice(["2026-09-22T10:00:00.123456Z", "soon", None])
    }
    raw_event_type = rng.choice(
        [" Purchase ", "PAGEVIEW", "system_error", "click", "", None, 7]
    )
    fields = {
        **_random_payload(rng, _random_timestamp(rng)),
        **ingest_fields,
        "event_type": raw_event_type,
    }
    if rng.random() < 0.4:
        fields["timestamp"] = "yesterday"
    full_payload = json.dumps(fields)
    payloads = [full_payload] * 8 + [
        full_payload[:-9],
        json.dumps({**ingest_fields, "page": None}),
        "[]",
        "",
        None,
    ]
    return {
        "payload": rng.choice(payloads),
        "queued_at": NOW - rng.choice([0 * TICK, TICK]),
    }


def _random_metric_row(rng: Random) -> dict:
    window_start = NOW - rng.choice(
        [-3 * DAY, 0 * DAY, 0 * DAY, 0 * DAY, DAY, 2 * DAY, 90 * DAY]
    )
    window_start -= rng.choice([-5, 0, 5, 7, 10, 10, 15, 60, 180]) * MINUTE
    update_delay = rng.choice(
        [-2 * MINUTE, 0 * TICK, TICK, MINUTE, 10 * MINUTE, 11 * MINUTE, -DAY, DAY]
    )
    known_types = ["pageview", "purchase", "purchase", "system_error"] * 8
    return metric(
        window_start,
        rng.choice([0, 1, 5, 27, 40]),
        event_type=rng.choice(known_types + [f"type-{number}" for number in range(12)]),
        region=rng.choice(REGIONS + [f"edge-{number}" for number in range(4)]),
        avg_duration_ms=rng.choice([None, 0.0, 100.0, 250.5]),
        purchase_total_usd=rng.choice([None, -1.25, 10.0, 10.0, 30.5]),
        avg_amount_usd=rng.choice([None, None, 5.0, 7.5]),
        severity_info=rng.randrange(2),
        updated_at=min(window_start, NOW) + update_delay,
    )


def _random_metrics_store(rng: Random, metrics_log: list[dict]) -> list[dict]:
    rows_by_key = {}
    for row in rng.sample(metrics_log, 200) + [
        _random_metric_row(rng) for _ in range(100)
    ]:
        row = {**row, "region": "unknown" if row["region"] is None else row["region"]}
        if rng.random() < 0.2:
            row["avg_amount_usd"] = None
        rows_by_key[row["event_type"], row["region"], row["window_start"]] = row
    return list(rows_by_key.values())


def _random_session_store(rng: Random) -> list[dict]:
    users = [user for user in dict.fromkeys(USERS) if user is not None]
    keys = [
        (user, session)
        for user in users
        for session in (f"s-{user}", "none", *EDGE_CASE_STRINGS)
    ]
    keys += [("u-hot", f"s-long-shared-prefix-{number}") for number in range(300)]
    return [
        {
            "user_id": user,
            "session_id": session,
            "started_at": rng.choice([None, _random_timestamp(rng)]),
            "ended_at": rng.choice(
                [None, _random_timestamp(rng), EXTREME_TIMESTAMPS[-1]]
            ),
            "page_count": rng.choice([None, 3]),
            "purchase_count": rng.choice([None, 1]),
            "total_duration_ms": rng.choice([None, 900]),
            "total_spent_usd": rng.choice([None, 2.5]),
            "last_page": rng.choice([None, "/stored"]),
            "written_at": NOW
            - rng.choice([DAY, DAY, 90 * DAY, 90 * DAY - TICK, 91 * DAY]),
        }
        for user, session in keys
    ]


def _random_live_frame(rng: Random) -> dict:
    counts = rng.choice(
        [{}, {"pageview": 3, "purchase": None, "click": 1.5}, {"system_error": 2}]
    )
    snapshot = {
        "ts": "2026-09-29T12:00:00Z",
        "event_type_counts": counts,
        "purchase_total_usd": 4,
    }
    error_rate = rng.choice([None, -1, 4.99, 5, 10, 25.5])
    payloads = [{**snapshot, "error_rate": error_rate}] * 6 + [
        snapshot,
        {"event_type_counts": counts},
    ]
    payloads += [{"type": "ping"}, {**snapshot, "type": "ping"}]
    payloads += [{"event_type_counts": "{}"}, [counts]]
    seconds = rng.choice([0, 1.499999, 1.5, 3, 599.5, 600, 601, 7200])
    return {
        "connection_id": rng.choice([1] * 40 + list(range(2, 80))),
        "received_at": NOW + timedelta(seconds=seconds),
        "payload": rng.choice(
            [*map(json.dumps, payloads), json.dumps(snapshot)[:-1], None]
        ),
    }


def _random_requests(rng: Random) -> list[dict]:
    requests = [_random_request(rng) for _ in range(400)]
    ages = [0 * TICK, 0 * TICK, TICK, -TICK, 5 * MINUTE, DAY, 30 * DAY]
    return requests + [
        {"endpoint": "snapshot", "requested_at": NOW - age} for age in ages
    ]


def _random_request(rng: Random) -> dict:
    def choose_or_none(*values: object) -> object:
        return rng.choice(values) if rng.random() < 0.5 else None

    metrics = ("event_count", "purchase_total_usd", "avg_duration_ms", "avg_amount_usd")
    return {
        "requested_at": NOW - rng.choice([0 * TICK, TICK, 5 * MINUTE]),
        "endpoint": rng.choice(
            ["timeseries", "top_n", "search"] * 4 + ["sessions", "Top_N"]
        ),
        "metric": choose_or_none(*metrics, ""),
        "range_start": choose_or_none(NOW - 3 * DAY, NOW - 10 * MINUTE, NOW + HOUR),
        "range_end": choose_or_none(
            NOW - DAY, NOW - TICK, datetime(9000, 1, 1, tzinfo=timezone.utc)
        ),
        "granularity": choose_or_none("5m", "15m", "1h", "1d", "1H"),
        "event_type": choose_or_none("pageview", "purchase", "", "Purchase"),
        "region": choose_or_none("us-east", "unknown", "", " "),
        "dimension": choose_or_none("region", "event_type", "event_type", "user_id"),
        "row_limit": choose_or_none(0, 1, 3, 100, 100, 101),
        "lookback": choose_or_none("5m", "15m", "1h", "6h", "24h", "3h"),
        "user_id": rng.choice(USERS),
        "search_text": rng.choice(
            [None, "?!", "CART", "shard failed shard", "refusé", "item 1"]
        ),
    }
