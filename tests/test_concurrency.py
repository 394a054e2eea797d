"""Test the sweep-line session concurrency calculation against a brute-force count."""

from __future__ import annotations

from datetime import timedelta
from random import Random

from tallyflow.plans.audience.jobs import concurrent_sessions
from tests.builders import NOW, collect_sorted_rows, write_tables

MINUTE = timedelta(minutes=1)


def test_peak_concurrency_matches_per_minute_counts(
    spark, tmp_path, splitting_small_keys
):
    rng = Random(1)
    starts = (rng.randrange(2000) for _ in range(400))
    intervals = [
        (rng.choice("aaabcd"), start, start + rng.choice([-1, 0, 1, 5, 23]))
        for start in starts
    ]
    sessions = [
        {
            "user_id": user,
            "started_at": NOW + start * MINUTE,
            "ended_at": NOW + end * MINUTE,
        }
        for user, start, end in intervals
    ]
    sessions += [{"user_id": "a", "started_at": NOW}, {"user_id": "a", "ended_at": NOW}]

    expected = []
    for window_start in range(0, 2100, 5):
        minutes = range(window_start, window_start + 5)
        active = [
            (u, s, e)
            for u, s, e in intervals
            if any(s <= minute <= e for minute in minutes)
        ]
        users = {
            minute: [u for u, s, e in active if s <= minute <= e] for minute in minutes
        }
        peak_at = max(minutes, key=lambda minute: len(users[minute]))
        counts = (
            len(active),
            sum(s in minutes for _, s, _ in active),
            len(users[peak_at]),
        )
        peak_users = max(len(set(user_ids)) for user_ids in users.values())
        if active:
            expected.append(
                (
                    NOW + window_start * MINUTE,
                    *counts,
                    NOW + peak_at * MINUTE,
                    peak_users,
                )
            )
    data_dir = write_tables(tmp_path, session_store=sessions)
    assert collect_sorted_rows(concurrent_sessions(spark, data_dir)) == expected


def test_empty_input_returns_no_windows(spark, datasets):
    assert concurrent_sessions(spark, datasets["empty"]).isEmpty()
