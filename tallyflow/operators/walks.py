"""Iterative solver for the linear system of a random walk, using joins and aggregations.

A node's *residual* is the remaining error in its equation. Each step adds the residual to the
node's value and propagates it along the edges, which costs one shuffle. Long walks would need
hundreds of such steps, so two techniques accelerate convergence:

- After each *cycle* of a few steps, the solver takes the combination of their iterates that minimizes
  the residual (reduced rank extrapolation). Only the residuals' inner products reach the driver.
- If convergence is still slow, each cycle halves the length of chains (pointer jumping) until none
  remain. A typical chain is a crawler's path through pages that nobody else views.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyflow.functions.measures import or_zero, row_count, sum_or_zero
from tallyflow.operators.skew import salted_join
from tallyflow.session import session_settings, task_count
from tallyflow.sources.scratch import Iterations, materialize, releases_scratch

_EDGES_PER_TASK = 100_000
_CYCLES_BEFORE_SHORTCUTS = 4
_STEPS_PER_CYCLE = 12
_RESIDUALS = tuple(f"residual_{step}" for step in range(_STEPS_PER_CYCLE + 1))


@releases_scratch
def fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-10, max_cycles: int = 2000
) -> DataFrame:
    """Solve value(target) = base(target) + the sum of weight * value(source) over incoming edges.

    `nodes` has `node` and `base`; `edges` has `source`, `target` and `weight`, one row per pair. The
    result has `node` and `value`. Plain iteration must converge for these weights, as it does for a
    random walk that eventually terminates. Raises if `tolerance` is not reached in `max_cycles`.
    """
    spark = nodes.sparkSession
    state, edges = _eliminate_self_loops(nodes, edges)
    state_checkpointer = Iterations(spark, "fixed-point")
    with session_settings(spark, _static_plan_settings(edges)):
        join_edges = salted_join(edges, "source", "target")
        relay_checkpointer = Iterations(spark, "relays")
        edge_checkpointer = Iterations(spark, "hops")
        has_chains = True
        for cycle in range(max_cycles):
            if has_chains and cycle >= _CYCLES_BEFORE_SHORTCUTS:
                relay_nodes = relay_checkpointer.advance(
                    _build_relay_nodes(state, edges)
                )
                if has_chains := _has_chains(relay_nodes):
                    state, edges = _bypass_relays(
                        state,
                        edge_checkpointer.advance(join_edges(relay_nodes, "relay")),
                    )
                    join_edges = salted_join(edges, "source", "target")
            checkpointed_df, gram_matrix = _checkpoint_with_inner_products(
                _propagate_residuals(state, join_edges), state_checkpointer
            )
            weights = _solve_extrapolation_weights(gram_matrix)
            # Step j adds residual j to the value, so it gets the total weight of all later iterates.
            state = checkpointed_df.select(
                "node",
                (
                    F.col("value") + _weighted_residual_sum(1 - np.cumsum(weights[:-1]))
                ).alias("value"),
                _weighted_residual_sum(weights).alias(_RESIDUALS[0]),
            )
            if weights @ gram_matrix @ weights <= tolerance**2:
                return state.select(
                    "node", (F.col("value") + F.col(_RESIDUALS[0])).alias("value")
                )
    raise RuntimeError(f"no convergence within {max_cycles * _STEPS_PER_CYCLE} steps")


def _eliminate_self_loops(
    nodes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Eliminate self-loops algebraically, then give every node a zero-weight self-loop.

    That edge carries the node's own columns through a step, so each step needs only one join.
    """
    is_self_loop = F.col("source") == F.col("target")
    self_loops = edges.where(is_self_loop).select(
        F.col("target").alias("node"), "weight"
    )
    nodes_with_gain = materialize(
        nodes.join(self_loops, "node", "left").select(
            "node", "base", (1 / (1 - or_zero("weight"))).alias("gain")
        )
    )
    scale_factors = nodes_with_gain.select(F.col("node").alias("target"), "gain")
    scaled_edges = (
        edges.where(~is_self_loop)
        .join(scale_factors, "target")
        .select("source", "target", (F.col("weight") * F.col("gain")).alias("weight"))
    )
    zero_weight_loops = nodes_with_gain.select("node", "node", F.lit(0.0))
    initial_state = nodes_with_gain.select(
        "node",
        F.lit(0.0).alias("value"),
        (F.col("base") * F.col("gain")).alias(_RESIDUALS[0]),
    )
    return initial_state, materialize(scaled_edges.union(zero_weight_loops))


def _build_relay_nodes(state: DataFrame, edges: DataFrame) -> DataFrame:
    """List each node as a `relay`; if its in-degree is 1, add that edge's `origin` and `pull` (weight)."""
    weight = F.col("weight")
    single_parent_nodes = (
        edges.where(weight != 0)
        .groupBy(F.col("target").alias("node"))
        .agg(
            row_count().alias("edges"),
            F.max("source").alias("origin"),
            F.max(weight).alias("pull"),
        )
        .where(F.col("edges") == 1)
    )
    relayed_residual = F.when(F.isnotnull("pull"), F.col(_RESIDUALS[0])).alias(
        "relayed"
    )
    relay = F.col("node").alias("relay")
    return state.join(single_parent_nodes, "node", "left").select(
        relay, "origin", "pull", relayed_residual
    )


def _has_chains(relay_nodes: DataFrame) -> bool:
    """Return whether any node with in-degree 1 has a parent that also has in-degree 1."""
    single_parent_nodes = relay_nodes.dropna(subset="pull")
    return (
        not single_parent_nodes.select("origin")
        .distinct()
        .intersect(single_parent_nodes.select("relay"))
        .isEmpty()
    )


def _bypass_relays(
    state: DataFrame, relay_edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rewire edges, joined to their source's relay row, to skip the relay and forward its residual."""
    weight = F.col("weight")
    residual = F.col(_RESIDUALS[0])
    residual_deltas = relay_edges.groupBy(F.col("target").alias("node")).agg(
        sum_or_zero(weight * F.col("relayed")).alias("gain")
    )
    updated_state = state.join(residual_deltas, "node").withColumn(
        _RESIDUALS[0], residual + F.col("gain")
    )
    return updated_state.drop("gain"), relay_edges.select(
        F.coalesce(F.when(weight != 0, F.col("origin")), "source").alias("source"),
        "target",
        (weight * F.coalesce("pull", F.lit(1.0))).alias("weight"),
    )


def _static_plan_settings(edges: DataFrame) -> dict[str, str]:
    """Return settings for a static plan. Every step has the same known size, so AQE doesn't help."""
    num_partitions = min(
        2 + edges.count() // _EDGES_PER_TASK, task_count(edges.sparkSession)
    )
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def _propagate_residuals(
    state: DataFrame, join_edges: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Compute each node's residuals at the start of a cycle and after every step.

    A step shifts the residuals back one column and puts the new one last. All steps therefore have
    the same schema, so they reuse the generated code and a single shuffle of the edges.
    """
    oldest_col = _RESIDUALS[0]
    latest_col = _RESIDUALS[-1]
    carried_cols = [
        F.expr(f"max(if(source = target, {input_col}, null)) AS {output_col}")
        for output_col, input_col in [("value", "value"), *pairwise(_RESIDUALS)]
    ]
    target_node = F.col("target").alias("node")
    next_residual = F.sum(F.col("weight") * F.col(latest_col)).alias(latest_col)
    state = state.select(
        "node", "value", *(F.col(oldest_col).alias(name) for name in _RESIDUALS)
    )
    for _ in range(_STEPS_PER_CYCLE):
        state = (
            join_edges(state, "node")
            .groupBy(target_node)
            .agg(*carried_cols, next_residual)
        )
    return state


def _checkpoint_with_inner_products(
    state: DataFrame, checkpointer: Iterations
) -> tuple[DataFrame, np.ndarray]:
    """Checkpoint a cycle's residuals and compute their Gram matrix in the same pass."""
    upper_indices = np.triu_indices(len(_RESIDUALS))
    sums_sql = ", ".join(
        f"sum({_RESIDUALS[i]} * {_RESIDUALS[j]})" for i, j in zip(*upper_indices)
    )
    observation = Observation()
    checkpointed_df = checkpointer.advance(
        state.observe(observation, F.expr(f"array({sums_sql}) AS sums"))
    )
    gram_matrix = np.zeros((len(_RESIDUALS), len(_RESIDUALS)))
    gram_matrix[upper_indices] = [value or 0.0 for value in observation.get["sums"]]
    # The ridge term absorbs rounding error and bounds the weights for nearly collinear residuals.
    return checkpointed_df, gram_matrix + np.triu(gram_matrix, 1).T + 1e-14 * np.diag(
        np.diag(gram_matrix)
    )


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Find weights summing to 1 that minimize the residual; use the last iterate if they don't help."""
    fallback_weights = np.eye(len(gram_matrix))[-1]
    norms = np.sqrt(np.diag(gram_matrix))
    if norms.min() < 1e-100:
        return fallback_weights
    weights = np.linalg.solve(gram_matrix / np.outer(norms, norms), 1 / norms) / norms
    weights /= weights.sum()
    # Require a sufficient decrease, since restarted extrapolation is prone to stagnation.
    has_sufficient_decrease = (
        0
        < weights @ gram_matrix @ weights
        < 0.1 * min(gram_matrix[0, 0], gram_matrix[-1, -1])
    )
    return weights if has_sufficient_decrease else fallback_weights


def _weighted_residual_sum(weights: np.ndarray) -> Column:
    terms = (f"{name} * {weight:.17e}" for name, weight in zip(_RESIDUALS, weights))
    return F.expr(" + ".join(terms))
