"""Recommend items using association rules mined from consecutive purchases.

Only a user's consecutive purchases are paired, so the number of pairs is linear in the number of
purchases, even for a user who buys the whole catalogue.

A popular item has both many buyers and many rules, so user-rule pairs far outnumber purchases.
These pairs are never materialized as rows. Each task aggregates them for one *tile* (a block of
users by a block of candidate items) and emits only each user's top items. No rules are pruned.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.measures import row_count
from tallyflow.operators.ordered import (
    MergeableAggregate,
    with_group_aggregates,
    with_row_number,
    with_previous,
)
from tallyflow.operators.ranking import top_per_group
from tallyflow.operators.skew import SplitWindow
from tallyflow.schemas import EVENT_ORDER
from tallyflow.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10

# Pseudo-count added to each item's total, so one co-occurrence cannot yield a high-confidence rule.
_CONFIDENCE_SMOOTHING = 10

# Score boost for the top best-seller, comparable to the confidence of a rule that is mostly noise.
_POPULARITY_WEIGHT = 0.0025

# Nearly every user joins to the same top best-seller ranks, so broadcast them to avoid a shuffle.
_BROADCAST_RANKS = 1024

# Approximate limit on the rule rows, and separately the user rows, that a task holds in memory.
_BLOCK_ROWS = 2**21

_USER_ITEM_KEY = ["user_id", "item_id"]
_TILE_KEY = ["user_block", "item_block"]


class Recommender:
    """Recommend items a user does not own, trained on `purchases` that have a user and an item.

    An item's score is the total confidence of all rules leading to it from items the user owns.
    Unowned best-sellers get a small boost and pad the list when rules yield too few items.
    """

    def __init__(self, purchases: DataFrame, length: int = NUM_RECOMMENDATIONS) -> None:
        self._length = length
        self._owned = materialize(purchases.select(*_USER_ITEM_KEY).distinct())
        self._best_sellers = materialize(_rank_by_buyers(self._owned))
        self.rules = materialize(_association_rules(purchases))
        self.baseline = materialize(self._best(self._unowned_best_sellers()))

    def recommend(self) -> DataFrame:
        """Return each user's recommendations as `user_id`, `position`, `item_id` and `score`."""
        return self._best(
            _top_items_per_tile(self._owned, self.baseline, self.rules, self._length)
        )

    def hits(
        self, recommendations: DataFrame, holdout_purchases: DataFrame
    ) -> dict[str, int]:
        """Count model and baseline hits on first-time purchases of known items by known users."""
        targets = (
            holdout_purchases.select(*_USER_ITEM_KEY)
            .distinct()
            .join(self._owned.hint("merge"), _USER_ITEM_KEY, "left_anti")
            .join(self._owned.select("user_id").distinct(), "user_id", "left_semi")
            .join(self._best_sellers, "item_id", "left_semi")
        )
        predictions_by_metric = {
            "model_hits": recommendations,
            "baseline_hits": self.baseline,
        }
        for metric, predictions in predictions_by_metric.items():
            positions = predictions.select(
                *_USER_ITEM_KEY, F.col("position").alias(metric)
            )
            # Force a sort-merge join: millions of these rows can compress enough to be broadcast.
            targets = targets.join(positions.hint("merge"), _USER_ITEM_KEY, "left")
        hit_counts = (F.count(metric).alias(metric) for metric in predictions_by_metric)
        return targets.agg(row_count().alias("targets"), *hit_counts).first().asDict()

    def _best(self, scored: DataFrame) -> DataFrame:
        top_items = top_per_group(
            scored, ["user_id"], [F.desc("score"), "item_id"], self._length
        )
        return top_items.select("user_id", "position", "item_id", "score")

    def _unowned_best_sellers(self) -> DataFrame:
        """Return enough unowned best-sellers for each user, even if they own all the top ones."""
        rank = F.col("rank")
        rank_range = F.sequence(F.lit(1), row_count() + self._length)
        ranks_per_user = self._owned.groupBy("user_id").agg(rank_range.alias("ranks"))
        candidate_ranks = ranks_per_user.select(
            "user_id", F.explode("ranks").alias("rank")
        )
        top_sellers = F.broadcast(self._best_sellers.where(rank <= _BROADCAST_RANKS))
        tail_ranks = candidate_ranks.where(rank > _BROADCAST_RANKS).hint("rebalance")
        return (
            candidate_ranks.join(top_sellers, "rank")
            .unionByName(tail_ranks.join(self._best_sellers, "rank"))
            .join(self._owned.hint("merge"), _USER_ITEM_KEY, "left_anti")
            .withColumn("score", _POPULARITY_WEIGHT / rank)
        )


def _top_items_per_tile(
    owned_items: DataFrame, baseline: DataFrame, rules: DataFrame, length: int
) -> DataFrame:
    """Return each user's top `length` unowned items per item block, with their total `score`."""
    grid_size = math.ceil(
        math.sqrt(owned_items.sparkSession.sparkContext.defaultParallelism)
    )
    num_item_blocks = max(grid_size, math.ceil(rules.count() / _BLOCK_ROWS))
    num_user_rows = owned_items.count() + baseline.count() / num_item_blocks
    num_user_blocks = max(2 * grid_size, math.ceil(num_user_rows / _BLOCK_ROWS))

    # Replicate owned items, as their rules can target any block. A -inf score excludes them.
    excluded = owned_items.withColumns(
        {"score": F.lit(-math.inf), "item_block": _explode_block_ids(num_item_blocks)}
    )
    boosted = baseline.drop("position").withColumn(
        "item_block", _hash_block_id(num_item_blocks, "item_id")
    )
    user_items = excluded.unionByName(boosted).withColumn(
        "user_block", _hash_block_id(num_user_blocks, "user_id")
    )
    tiled_rules = rules.withColumns(
        {
            "user_block": _explode_block_ids(num_user_blocks),
            "item_block": _hash_block_id(num_item_blocks, "suggested"),
        }
    )
    tiles = user_items.groupBy(*_TILE_KEY).cogroup(tiled_rules.groupBy(*_TILE_KEY))
    return tiles.applyInArrow(
        lambda user_items, rules: _score_tile(user_items, rules, length),
        "user_id string, item_id string, score double",
    )


def _hash_block_id(num_blocks: int, column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _score_tile(user_items: pa.Table, rules: pa.Table, length: int) -> pa.Table:
    """Add owned items' rule confidences to the initial scores and return each user's top items."""
    user_items = user_items.sort_by([(name, "ascending") for name in _USER_ITEM_KEY])
    id_columns = [user_items["item_id"], rules["item_id"], rules["suggested"]]
    items = pa.concat_arrays([column.unique() for column in id_columns]).unique().sort()
    initial_items, antecedents, consequents = (
        pc.index_in(c, items).to_numpy().astype(np.intp) for c in id_columns
    )
    rule_order = np.argsort(antecedents)
    consequents, confidence = (
        consequents[rule_order],
        rules["confidence"].to_numpy()[rule_order],
    )
    offsets = np.searchsorted(
        antecedents[rule_order], np.arange(len(items) + 1)
    ).tolist()
    users, rows_per_user = user_items["user_id"].value_counts().flatten()
    initial_scores = user_items["score"].to_numpy()

    total_scores = np.zeros(len(items))
    top_items = np.zeros((len(users), length), np.intp)
    top_scores = np.full(top_items.shape, -np.inf)
    for user_index, (start, stop) in enumerate(
        pairwise([0, *np.cumsum(rows_per_user).tolist()])
    ):
        item_indices, item_scores = (
            initial_items[start:stop],
            initial_scores[start:stop],
        )
        rule_slices = [
            slice(offsets[item], offsets[item + 1])
            for item in item_indices[item_scores < 0].tolist()
        ]
        candidates = np.concatenate(
            [*(consequents[s] for s in rule_slices), item_indices]
        )
        np.add.at(
            total_scores,
            candidates,
            np.concatenate([*(confidence[s] for s in rule_slices), item_scores]),
        )
        top_k = _top_k_items(total_scores, candidates, len(rule_slices) + 1, length)
        top_items[user_index, : len(top_k)], top_scores[user_index, : len(top_k)] = (
            top_k,
            total_scores[top_k],
        )
        total_scores[candidates] = 0
    valid_indices = np.nonzero(np.isfinite(top_scores))
    columns = [
        users.take(valid_indices[0]),
        items.take(top_items[valid_indices]),
        top_scores[valid_indices],
    ]
    return pa.table(columns, names=[*_USER_ITEM_KEY, "score"])


def _top_k_items(
    total_scores: np.ndarray, items: np.ndarray, max_occurrences: int, length: int
) -> np.ndarray:
    """Return the top `length` distinct items by score, breaking ties by lowest index.

    No item may appear in `items` more than `max_occurrences` times.
    """
    if len(items) > (num_candidates := length * max_occurrences):
        scores = total_scores[items]
        items = items[scores >= np.partition(scores, -num_candidates)[-num_candidates]]
    items = np.unique(items)
    return items[np.argsort(-total_scores[items], kind="stable")[:length]]


def _rank_by_buyers(owned_items: DataFrame) -> DataFrame:
    items = materialize(
        owned_items.groupBy("item_id").agg((-row_count()).alias("negated_buyers"))
    )
    popularity_window = SplitWindow.sampled(items, [], ["negated_buyers", "item_id"])
    return with_row_number(items, popularity_window, "rank").select("item_id", "rank")


def _association_rules(purchases: DataFrame) -> DataFrame:
    """Mine `item_id` -> `suggested` rules. Each item's `confidence` values sum to less than 1."""
    records = purchases.select(*_USER_ITEM_KEY, *EVENT_ORDER)
    user_window = SplitWindow.sampled(records, ["user_id"], EVENT_ORDER)
    previous_item = F.col("previous.item_id")
    current_item = F.col("item_id")
    user_count = F.col("users")
    symmetric_pairs = F.stack(
        F.lit(2), previous_item, current_item, current_item, previous_item
    )
    pair_counts = materialize(
        with_previous(user_window.distinct(records), user_window, "item_id")
        .where(previous_item != current_item)
        .select("user_id", symmetric_pairs.alias("item_id", "suggested"))
        .groupBy("item_id", "suggested")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    confidence = (user_count / (F.col("all_users") + _CONFIDENCE_SMOOTHING)).alias(
        "confidence"
    )
    with_totals = with_group_aggregates(
        pair_counts,
        ["item_id"],
        ["suggested"],
        all_users=MergeableAggregate(F.sum, user_count),
    )
    return with_totals.select("item_id", "suggested", confidence)
