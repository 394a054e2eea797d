"""Test funnels, sequences and baskets with non-default parameters against Python references."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest

from tallyflow.operators import audience, baskets, funnels, sequences, sessions
from tallyflow.operators.funnels import Step
from tallyflow.operators.skew import HOT_KEY_MIN_ROWS
from tallyflow.session import session_settings
from tests.builders import (
    NOW,
    at,
    make_events_df,
    collect_rows,
    get_physical_plan,
    purchase,
    collect_sorted_rows,
    view,
)


def test_funnel_allows_repeated_steps_and_requires_strictly_increasing_timestamps():
    rng = Random(1)
    views = [
        view(
            NOW + rng.randrange(25) * timedelta(minutes=2),
            rng.choice("abc"),
            user_id=user,
        )
        for user in [f"u-{rng.randrange(60)}" for _ in range(500)]
    ]
    pages, users_per_step = "abaca", Counter()
    for user in {row["user_id"] for row in views}:
        user_views, prev_ts = [row for row in views if row["user_id"] == user], at(
            "00:00"
        )
        for step, page in enumerate(pages, 1):
            candidate_times = [
                r["event_ts"]
                for r in user_views
                if r["page"] == page and r["event_ts"] > prev_ts
            ]
            if not candidate_times:
                break
            prev_ts = min(candidate_times)
            users_per_step[step] += 1
    result_df = funnels.funnel(
        make_events_df(*views), [Step("pageview", page) for page in pages]
    )
    assert collect_sorted_rows(result_df, "step", "user_count") == sorted(
        users_per_step.items()
    )


@pytest.mark.parametrize("has_hot_users", [False, True])
def test_step_events_are_deduplicated_and_include_user_step_times(has_hot_users):
    rng = Random(4)
    pages_by_user = {"busy": "abc", "stuck": "bc"}
    views = [
        view(NOW + rng.randrange(90) * timedelta(minutes=1), page, user_id=user)
        for user in [
            *[*pages_by_user] * 300,
            *rng.choices([None, "", *"pqrstuvwxyz"], k=40),
        ]
        for page in rng.choice(pages_by_user.get(user, "abcd"))
    ]
    steps = [Step("pageview", page) for page in "abc"]
    step_events_df = funnels.extract_step_events(
        make_events_df(*views), ["user_id"], steps
    )
    time_exprs = [f"get(reached_at, {step})" for step in range(3)]
    per_user_df = funnels.compute_step_times(step_events_df, ["user_id"], 3).selectExpr(
        "user_id", *time_exprs
    )
    times_by_user = {
        user: step_times for user, *step_times in collect_rows(per_user_df)
    }

    duplicated_df = step_events_df.selectExpr("*", "explode(array(2, 1)) AS copy")
    hot_key_threshold = "100" if has_hot_users else "10000"
    with session_settings(
        duplicated_df.sparkSession, {HOT_KEY_MIN_ROWS: hot_key_threshold}
    ):
        result_df = funnels.compute_step_times(
            duplicated_df, ["user_id"], 3, per_moment=True
        )
    plan = get_physical_plan(result_df)
    if has_hot_users:
        assert "BroadcastHashJoin" in plan
    else:
        assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    assert collect_sorted_rows(
        result_df.selectExpr(*duplicated_df.columns, *time_exprs)
    ) == [
        (*row, 1, *times_by_user.get(row[0], [None] * 3))
        for row in collect_sorted_rows(step_events_df.distinct())
    ]


def test_funnel_requires_at_least_one_step():
    with pytest.raises(ValueError, match="at least one step"):
        funnels.funnel(make_events_df(), [])


def test_gap_equal_to_inactivity_timeout_continues_visit():
    events_df = make_events_df(
        view("12:00"), view("12:30", session_id="s-2"), view("13:00:00.000001")
    )
    assert collect_sorted_rows(
        sessions.visits(events_df), "visit_number", "page_count", "session_id_count"
    ) == [
        (1, 2, 2),
        (2, 1, 1),
    ]


def test_burst_is_detected_across_chunk_boundary():
    times = ["12:00", "12:09:30", "12:09:59", "12:10:00", "12:10:29.999999", "12:10:30"]
    result_df = audience.burst_rates(make_events_df(*map(view, times)))
    assert collect_rows(result_df) == [("u-1", 6, 4, at("12:09:30"))]


def test_frequent_sequences_match_brute_force_counts():
    rng = Random(2)
    paths = [rng.choices("aaabbcdefg", k=rng.choice([1, 3, 6, 25])) for _ in range(30)]
    paths += [
        ["a"] * rng.randint(58, 66) + rng.choices("abcdefg", k=9) for _ in range(10)
    ]
    views = [
        view(
            NOW + position * timedelta(minutes=4), page, session_id=f"s-{session_index}"
        )
        for session_index, path in enumerate(paths)
        for position, page in enumerate(path)
    ]
    support = Counter(
        sequence
        for path in paths
        for size in (2, 3)
        for sequence in set(combinations(path, size))
    )
    result_df = sequences.frequent_sequences(
        make_events_df(*views), min_share=0.275, max_length=3
    )
    assert {row[: row[3]]: row[4] for row in collect_rows(result_df)} == {
        sequence: count for sequence, count in support.items() if count >= 11
    }


@pytest.mark.parametrize("tile_items", [1, 5, 25, 100])
def test_item_pair_counts_are_exact_for_any_tile_size(tile_items):
    rng = Random(3)
    catalogue = [f"item-{item_index}" for item_index in range(60)]
    session_baskets = [
        rng.sample(catalogue, size) for size in [1, 2, 3, 4, 5] * 12 + [12, 20, 45]
    ]
    events_df = make_events_df(
        *(
            purchase(item_id=item, session_id=f"s-{session_index}")
            for session_index, basket in enumerate(session_baskets)
            for item in [*basket, basket[0]]
        )
    )
    support = Counter(
        pair for basket in session_baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = baskets.item_pairs(events_df, tile_items=tile_items)
    assert collect_sorted_rows(result_df, "item_a", "item_b", "pair_baskets") == sorted(
        (*pair, count) for pair, count in support.items() if count >= 2
    )
