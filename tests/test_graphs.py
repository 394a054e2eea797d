"""Test iterative graph algorithms against dense linear algebra and pure-Python references."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise, takewhile
from random import Random

import numpy as np
import pytest

from tallyflow.operators.components import connected_components
from tallyflow.operators.walks import fixed_point
from tallyflow.plans.journeys import jobs
from tests.builders import make_df_from_ddl, collect_rows, collect_sorted_rows
from tests.comparison import query_rows

NODES_SCHEMA = "node int, base double"
EDGES_SCHEMA = "source int, target int, weight double"


def test_connected_components_on_shuffled_chain_star_and_cycle(splitting_small_keys):
    chain = Random(1).sample(range(1000, 2000), 200)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(100, 400)),
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    result_df = connected_components(
        make_df_from_ddl("a int, b int", *edges, (2, 1), (7, 7))
    )
    components = [chain, [900, *range(100, 400)], [1, 2, 3]]
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(nodes)) for nodes in components for node in nodes
    )


def test_fixed_point_converges_quickly_with_low_absorption_probability():
    edges = [(0, 1, 0.999), (1, 0, 0.999), (2, 2, 0.999999), (3, 4, 1.0)]
    nodes_df = make_df_from_ddl(
        NODES_SCHEMA, (0, 0.001), (1, 0.0), (2, 0.0000005), (3, 0.0), (4, 0.0)
    )
    solution = dict(
        collect_rows(
            fixed_point(nodes_df, make_df_from_ddl(EDGES_SCHEMA, *edges), max_cycles=5)
        )
    )
    first_value = 0.001 / (1 - 0.999**2)
    assert solution == pytest.approx(
        {0: first_value, 1: 0.999 * first_value, 2: 0.5, 3: 0, 4: 0}, abs=1e-8
    )
    assert solution[4] == 0


def test_salted_hub_propagates_to_each_neighbour_once(splitting_small_keys):
    spokes = range(1, 201)
    nodes_df = make_df_from_ddl(
        NODES_SCHEMA, (0, 1.0), *((spoke, 0.0) for spoke in spokes)
    )
    edges = [edge for spoke in spokes for edge in ((0, spoke, 0.0025), (spoke, 0, 1.0))]
    solution = dict(
        collect_rows(fixed_point(nodes_df, make_df_from_ddl(EDGES_SCHEMA, *edges)))
    )
    assert solution == pytest.approx({0: 2.0, **dict.fromkeys(spokes, 0.005)})


def test_long_chain_converges_in_far_fewer_iterations_than_nodes():
    nodes_df = make_df_from_ddl(
        NODES_SCHEMA, *((node, float(node == 0)) for node in range(600))
    )
    edges_df = make_df_from_ddl(
        EDGES_SCHEMA,
        *((source, target, 1.0) for source, target in pairwise(range(600))),
    )
    solution_df = fixed_point(nodes_df, edges_df, max_cycles=12)
    assert [value for _, value in collect_sorted_rows(solution_df)] == pytest.approx(
        [1.0] * 600, abs=1e-8
    )
    with pytest.raises(RuntimeError, match="no convergence"):
        fixed_point(nodes_df, edges_df, max_cycles=1)


def test_chain_ending_in_salted_hub_converges_quickly(splitting_small_keys):
    chain, spokes = range(100), range(100, 400)
    nodes_df = make_df_from_ddl(
        NODES_SCHEMA, *((node, float(node == 0)) for node in range(400))
    )
    edges = [
        *((*edge, 1.0) for edge in pairwise(chain)),
        *((99, spoke, 0.001) for spoke in spokes),
    ]
    solution = collect_sorted_rows(
        fixed_point(nodes_df, make_df_from_ddl(EDGES_SCHEMA, *edges), max_cycles=8)
    )
    assert [value for _, value in solution] == pytest.approx(
        [1.0] * 100 + [0.001] * 300, abs=1e-8
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_page_importance_matches_stationary_distribution(spark, datasets, dataset):
    views = query_rows(datasets[dataset], "SELECT page, next_page FROM numbered_views")
    pages = sorted({page for page, _ in views})
    transitions = np.zeros((len(pages), len(pages)))
    for (page, next_page), count in Counter(views).items():
        if next_page is not None:
            transitions[pages.index(page), pages.index(next_page)] = count
    out_degree = transitions.sum(axis=1, keepdims=True)
    transition_probs = np.where(
        out_degree > 0, transitions / np.maximum(out_degree, 1), 1 / len(pages)
    )
    stationary = np.linalg.matrix_power(
        0.85 * transition_probs + 0.15 / len(pages), 512
    )[0]

    result = collect_sorted_rows(jobs.page_importance(spark, datasets[dataset]))
    assert [row[:3] for row in result] == list(
        zip(pages, transitions.sum(axis=0), out_degree[:, 0])
    )
    assert [row[3] for row in result] == pytest.approx(stationary, rel=1e-8)


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_conversion_probability_matches_absorbing_markov_chain(
    spark, datasets, dataset
):
    sessions = defaultdict(list)
    for user, session, event_type, page, *_ in query_rows(
        datasets[dataset],
        """SELECT DISTINCT user_id, session_id, event_type, page, event_ts, record_id
           FROM user_records
           WHERE session_id IS NOT NULL AND (event_type = 'purchase' OR page IS NOT NULL)
           ORDER BY event_ts, record_id""",
    ):
        sessions[user, session].append(page if event_type == "pageview" else None)

    transitions = Counter()
    for events in sessions.values():
        path = list(takewhile(lambda page: page is not None, events))
        transitions.update(pairwise([*path, len(path) < len(events)]))
    pages = sorted({page for page, _ in transitions})
    counts = np.zeros((len(pages), len(pages) + 2))
    states = [*pages, True, False]
    for (page, next_state), count in transitions.items():
        counts[pages.index(page), states.index(next_state)] = count
    transition_probs = counts / counts.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(pages)) - transition_probs[:, :-2], transition_probs[:, -2]
    )

    result = collect_sorted_rows(
        jobs.page_conversion_probability(spark, datasets[dataset])
    )
    assert [row[:2] for row in result] == list(zip(pages, counts.sum(axis=1)))
    assert [row[2] for row in result] == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "job", [jobs.page_importance, jobs.page_conversion_probability]
)
def test_empty_input_returns_no_pages(spark, datasets, job):
    assert job(spark, datasets["empty"]).isEmpty()
