"""Evaluate models on held-out events using independently computed metrics."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.functions.times import timestamp_literal
from tallyflow.models import forecast, propensity, recommendations, root_cause
from tallyflow.models.error_families import describe_families, cluster_errors
from tallyflow.models.recommendations import Recommender
from tallyflow.plans.catalog import get_area_jobs
from tallyflow.plans.common import HOLDOUT_START
from tallyflow.plans.predictions import jobs
from tallyflow.plans.reliability import jobs as reliability
from tallyflow.sources.parquet import read_events
from tests.builders import (
    NOW,
    at,
    error,
    make_events_df,
    collect_rows,
    purchase,
    reports,
    collect_sorted_rows,
    count_rows_per_operator,
    view,
)
from tests.comparison import query_rows

sample_datasets = pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])


@sample_datasets
def test_forecast_beats_seasonal_naive_baseline(spark, datasets, dataset, tmp_path):
    query = "SELECT event_type, date_trunc('hour', event_ts) FROM accepted_records"
    counts = Counter(query_rows(datasets[dataset], query))
    result = collect_rows(
        jobs.traffic_forecast(spark, datasets[dataset], output_dir=str(tmp_path))
    )
    assert len({row[:2] for row in result}) == len(result) == 504
    assert all(
        actual == counts[event_type, hour] and predicted >= 0
        for event_type, hour, actual, predicted in result
    )
    week = timedelta(weeks=1)
    model_sse = sum((predicted - actual) ** 2 for _, _, actual, predicted in result)
    baseline_sse = sum(
        (counts[event_type, hour - week] - actual) ** 2
        for event_type, hour, actual, _ in result
    )
    assert model_sse < 0.8 * baseline_sse
    assert reports(tmp_path) == [
        pytest.approx(
            {
                "forecast_squared_error": model_sse,
                "baseline_squared_error": baseline_sse,
            }
        )
    ]


def test_forecast_ignores_events_at_or_after_cutoff(spark, datasets):
    events_df = read_events(spark, datasets["sf0.001"])
    with_holdout, without_holdout = (
        collect_sorted_rows(
            forecast.forecast_volume(input_df, HOLDOUT_START),
            "hour_start",
            "forecast_count",
        )
        for input_df in (
            events_df,
            events_df.where(F.col("event_ts") < timestamp_literal(HOLDOUT_START)),
        )
    )
    assert with_holdout == without_holdout


def test_forecast_is_robust_to_single_hour_spike():
    steady_views = [
        view(NOW - timedelta(hours=hours)) for hours in range(1, 4 * 168 + 1)
    ]
    spike_views = [view(NOW - timedelta(days=10))] * 3000
    forecast_df = forecast.forecast_volume(
        make_events_df(*steady_views, *spike_views), NOW
    )
    assert set(
        collect_rows(forecast_df.where("event_type = 'pageview'"), "forecast_count")
    ) == {(1.0,)}


@pytest.mark.parametrize(
    ("weeks", "idle_weeks", "level"), [(2, 0, 1), (8, 0, 2), (2, 6, 1)]
)
def test_forecast_uses_full_history_excluding_idle_weeks_and_outlier_timestamps(
    weeks, idle_weeks, level
):
    ages = [
        age
        for age in range(1, weeks * 168 + 1)
        for _ in range(1 if age <= 4 * 168 else 3)
    ]
    outlier_view = view(NOW - timedelta(days=2000))
    events_df = make_events_df(
        outlier_view, *(view(NOW - timedelta(hours=age)) for age in ages)
    )
    forecast_df = forecast.forecast_volume(events_df, NOW + timedelta(weeks=idle_weeks))
    assert set(
        collect_rows(forecast_df.where("event_type = 'pageview'"), "forecast_count")
    ) == {(level,)}


@sample_datasets
def test_next_page_prediction_beats_popularity_baseline(
    spark, datasets, dataset, tmp_path
):
    transitions = query_rows(
        datasets[dataset],
        """SELECT record_id, page, next_page, event_ts, next_ts
           FROM numbered_views WHERE next_page IS NOT NULL""",
    )
    train_counts = Counter(
        transition[2] for transition in transitions if transition[4] < HOLDOUT_START
    )
    top_pages = sorted(train_counts, key=lambda page: (-train_counts[page], page))[:3]
    result = collect_sorted_rows(
        jobs.next_page_prediction(spark, datasets[dataset], output_dir=str(tmp_path))
    )
    assert [row[:3] for row in result] == sorted(
        t[:3] for t in transitions if t[3] >= HOLDOUT_START
    )
    assert all(len(set(row[3:]) & train_counts.keys()) == 3 for row in result)
    hits = sum(row[2] in row[3:] for row in result)
    assert hits >= 1.1 * sum(row[2] in top_pages for row in result)
    assert reports(tmp_path)[0]["model_hit_rate"] == pytest.approx(hits / len(result))


@sample_datasets
def test_purchase_propensity_meets_auc_threshold(spark, datasets, dataset, tmp_path):
    outcomes = query_rows(
        datasets[dataset],
        f"""SELECT user_id, session_id,
                   list_sort(list(event_ts) FILTER (event_type = 'pageview'))[2] AS scored_at,
                   coalesce(max(event_ts) FILTER (event_type = 'purchase') > scored_at, false)
            FROM (SELECT DISTINCT * FROM user_records WHERE session_id IS NOT NULL)
            GROUP BY user_id, session_id HAVING scored_at >= '{HOLDOUT_START}'""",
    )
    result = collect_sorted_rows(
        jobs.purchase_propensity(spark, datasets[dataset], output_dir=str(tmp_path))
    )
    assert [row[:4] for row in result] == sorted(outcomes)
    assert all(0 <= row[4] <= 1 for row in result)
    positive_scores, negative_scores = (
        [row[4] for row in result if row[3] == label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.7
    assert reports(tmp_path)[0]["auc"] == pytest.approx(auc, abs=0.01)


def test_propensity_features_do_not_leak_events_after_second_view():
    past_events = [
        purchase("10:00", session_id="s-0"),
        view("12:00"),
        view("12:01", "/cart"),
    ]
    future_events = [
        view("12:02", "/checkout"),
        purchase("12:03"),
        purchase("12:01:30", session_id="s-9"),
    ]
    columns = (*propensity.CATEGORICAL_FEATURES, *propensity.NUMERIC_FEATURES)
    before_df, after_df = (
        propensity.session_features(make_events_df(*events), cutoff=at("12:03"))
        for events in (past_events, past_events + future_events)
    )
    assert collect_rows(before_df, *columns) == collect_rows(after_df, *columns)
    assert collect_rows(after_df, "purchased", "purchased_by_cutoff") == [(True, False)]


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "awkward"])
def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, datasets, dataset, tmp_path
):
    train_items = defaultdict(set)
    holdout_purchases = set()
    for user, item, time in query_rows(
        datasets[dataset],
        """SELECT user_id, item_id, min(event_ts) FROM user_records
           WHERE event_type = 'purchase' AND item_id IS NOT NULL GROUP BY ALL""",
    ):
        (
            train_items[user].add(item)
            if time < HOLDOUT_START
            else holdout_purchases.add((user, item))
        )
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recs_by_user = defaultdict(list)
    result_df = jobs.item_recommendations(
        spark, datasets[dataset], output_dir=str(tmp_path)
    )
    for user, *entry in collect_sorted_rows(result_df):
        recs_by_user[user].append(entry)
    hits = baseline_hits = 0
    for user, items in train_items.items():
        candidates = [item for item in best_sellers if item not in items]
        positions, recommended, scores = (
            list(column) for column in zip(*recs_by_user[user])
        )
        assert positions == list(range(1, min(len(candidates), 10) + 1))
        assert len(set(recommended) & set(candidates)) == len(recommended)
        assert scores == sorted(scores, reverse=True)
        hits += sum((user, item) in holdout_purchases for item in recommended)
        baseline_hits += sum(
            (user, item) in holdout_purchases for item in candidates[:10]
        )

    target_count = sum(
        user in train_items and item in buyer_counts for user, item in holdout_purchases
    )
    expected_metrics = {
        "targets": target_count,
        "model_hits": hits,
        "baseline_hits": baseline_hits,
    }
    assert reports(tmp_path) == [expected_metrics]
    assert dataset == "awkward" or hits >= 1.5 * baseline_hits


def test_recommender_keeps_all_rules_for_item_with_many_tied_neighbours():
    purchases = [
        purchase(time, user_id=f"u-{n}", item_id=item)
        for n in range(300)
        for time, item in (("12:00", "hub"), ("12:01", f"item-{n}"))
    ]
    assert (
        Recommender(make_events_df(*purchases)).rules.where("item_id = 'hub'").count()
        == 300
    )


def make_purchase_history_df(histories):
    return make_events_df(
        *(
            purchase(NOW + timedelta(seconds=position), user_id=user, item_id=item)
            for user, items in histories.items()
            for position, item in enumerate(items)
        )
    )


def test_recommender_intermediate_rows_scale_linearly_with_popular_item_buyers():
    def get_max_operator_rows(num_buyers):
        purchases_df = make_purchase_history_df(
            {f"u-{n}": ["hub", f"item-{n}"] for n in range(num_buyers)}
        )
        return max(
            row_count
            for _, row_count in count_rows_per_operator(
                Recommender(purchases_df).recommend()
            )
        )

    assert get_max_operator_rows(1200) <= 4.1 * get_max_operator_rows(300)


@pytest.mark.parametrize("block_rows", [200, 10**6])
def test_recommendations_match_brute_force_scoring_for_any_block_size(
    block_rows, monkeypatch
):
    monkeypatch.setattr(recommendations, "_BLOCK_ROWS", block_rows)
    rng = Random(3)
    catalogue = ["", "É", "\U0001f600", *(f"item-{n}" for n in range(150))]
    histories = {
        f"u-{n}": ["hub", *rng.choices(catalogue, k=n % 7)] for n in range(200)
    }
    histories |= {"collector": catalogue[2:], "loner": ["unlinked"]}

    pair_counts = defaultdict(Counter)
    for items in histories.values():
        for antecedent, consequent in {*pairwise(items), *pairwise(items[::-1])} - {
            (i, i) for i in items
        }:
            pair_counts[antecedent][consequent] += 1
    buyer_counts = Counter(item for items in histories.values() for item in set(items))
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    expected = []
    for user, items in histories.items():
        scores = Counter()
        for item in sorted(set(items)):
            for consequent, user_count in pair_counts[item].items():
                scores[consequent] += user_count / (pair_counts[item].total() + 10)
        for item in [item for item in best_sellers if item not in items][:10]:
            scores[item] += 0.0025 / (best_sellers.index(item) + 1)
        top_items = sorted(
            set(scores) - set(items), key=lambda item: (-scores[item], item)
        )[:10]
        expected += [
            (user, rank, item, scores[item]) for rank, item in enumerate(top_items, 1)
        ]

    assert collect_sorted_rows(
        Recommender(make_purchase_history_df(histories)).recommend()
    ) == sorted(expected)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, datasets, dataset, tmp_path
):
    profiles = query_rows(
        datasets[dataset],
        """SELECT count(DISTINCT session_id), count(*) FILTER (event_type = 'pageview'),
                  count(*) FILTER (event_type = 'purchase'),
                  coalesce(sum(amount_usd) FILTER (event_type = 'purchase'), 0)
           FROM user_records GROUP BY user_id ORDER BY user_id""",
    )
    result = collect_sorted_rows(
        jobs.user_segments(spark, datasets[dataset], output_dir=str(tmp_path))
    )
    assert np.array([row[1:5] for row in result]) == pytest.approx(np.array(profiles))
    log_features = np.log1p(np.maximum(profiles, 0))
    labels = np.array([row[5] for row in result])
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * (scaled_features**2).sum()
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95

    saved_segments = collect_sorted_rows(spark.read.parquet(str(tmp_path / "segments")))
    assert [row[1] for row in saved_segments] == np.bincount(labels).tolist()
    assert np.array([row[2] for row in saved_segments]) == pytest.approx(centroids)


def test_error_families_group_messages_differing_by_name_or_sharing_stack_trace():
    def make_old_error(text, service="auth-svc"):
        return error(NOW - timedelta(days=20), service, message=text)

    # Synthetic stack frames.
    trace = "".join(
        f"\n\tat {name}.run(line {len(name)})" for name in "abcdefghijklmnop"
    )
    names = ["oak", "elm", "ash", "fir"]
    events_df = make_events_df(
        *(
            make_old_error(f"word list {name} failed to load")
            for name in [*names, "oak"]
        ),
        make_old_error("Word list yew failed to load", "search-svc"),
        make_old_error("pool exhausted" + trace),
        make_old_error("pool exhausted"),
        make_old_error("no connection left" + trace),
        *(
            error(NOW, message=f"tenant {name} is over its disk quota of 5 GB")
            for name in names
        ),
    )
    columns = ("family", "signature_count", "service_count", "error_count", "is_new")
    assert collect_sorted_rows(
        describe_families(cluster_errors(events_df)), *columns
    ) == [
        ("pool exhausted", 2, 1, 3, False),
        ("tenant ash is over its disk quota of # gb", 4, 1, 4, True),
        ("word list oak failed to load", 5, 2, 6, False),
    ]


def test_error_families_match_connected_components_of_exact_jaccard_similarity():
    # Synthetic messages. Shared tokens put dissimilar texts in the same bucket, so a bucket's
    # representative may be dissimilar to its other members.
    rng = Random(2)
    names = ["".join(letters) for letters in product("bcdfghjk", repeat=2)]
    token_sets = {
        frozenset(["the", "pool", "has", "no", *rng.sample(names, 4)])
        for _ in range(200)
    }
    expected_families = {tokens: frozenset([tokens]) for tokens in token_sets}
    for left, right in combinations(token_sets, 2):
        if len(left & right) / len(left | right) >= 0.6:
            merged = expected_families[left] | expected_families[right]
            expected_families.update(dict.fromkeys(merged, merged))

    events_df = make_events_df(
        *(error(message=" ".join(sorted(tokens))) for tokens in token_sets)
    )
    actual_families = defaultdict(set)
    for family, signature in collect_rows(
        cluster_errors(events_df), "family", "signature"
    ):
        actual_families[family].add(frozenset(signature.split()))
    assert set(map(frozenset, actual_families.values())) == set(
        expected_families.values()
    )
    assert len(actual_families) < len(token_sets)


def test_root_cause_ranks_usual_leading_service_first_despite_slightly_late_onset():
    rng = Random(1)

    def make_burst(service, day, delay_seconds, count):
        start = at("12:00", days=-day) + timedelta(seconds=delay_seconds)
        return [
            error(start + timedelta(seconds=600 * n / count), service)
            for n in range(count)
        ]

    noise = [
        error(
            NOW - timedelta(minutes=rng.randrange(14_400)),
            rng.choice(["db", "web", "mail"]),
        )
        for _ in range(100)
    ]
    historical_errors = [
        row
        for day in range(1, 7)
        for row in make_burst("db", day, 0, 20) + make_burst("web", day, 180, 40)
    ]
    events_df = make_events_df(
        *noise,
        *historical_errors,
        *make_burst("web", 0, 0, 40),
        *make_burst("db", 0, 30, 20),
    )

    onsets_df = root_cause.detect_outage_onsets(events_df)
    lead_lag_df = root_cause.learn_lead_lag(onsets_df)
    [(outage_count, lead_seconds)] = collect_rows(
        lead_lag_df.where("service = 'db'"), "outages", "median_lead_seconds"
    )
    assert outage_count == 7 and lead_seconds == pytest.approx(180, abs=30)
    ranking_df = root_cause.rank_root_causes(onsets_df, lead_lag_df)
    assert (
        collect_sorted_rows(ranking_df, "position", "service")
        == [(1, "db")] * 7 + [(2, "web")] * 7
    )


def test_lead_lag_includes_pairs_of_lagging_services():
    onset_times = {"a": "12:00", "b": "12:01", "c": "12:04"}
    events_df = make_events_df(
        *(
            error(time, service)
            for service, time in onset_times.items()
            for _ in range(20)
        )
    )
    baseline_df = make_events_df(error(at("12:00", days=-5), "a"))
    lead_lag_df = root_cause.learn_lead_lag(
        root_cause.detect_outage_onsets(events_df.union(baseline_df))
    )
    lead_times_df = lead_lag_df.where("service < other").select(
        "service", "other", "median_lead_seconds"
    )
    assert collect_sorted_rows(lead_times_df) == [
        ("a", "b", 60),
        ("a", "c", 240),
        ("b", "c", 180),
    ]


@pytest.mark.parametrize(
    "job",
    [
        *get_area_jobs("predictions").values(),
        reliability.error_message_clusters,
        reliability.incident_root_cause,
    ],
)
def test_models_handle_edge_case_and_empty_datasets(spark, datasets, job):
    assert collect_rows(job(spark, datasets["awkward"]))
    expected_row_count = 504 if job is jobs.traffic_forecast else 0
    assert len(collect_rows(job(spark, datasets["empty"]))) == expected_row_count
