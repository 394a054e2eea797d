"""Exact co-occurrence counts for items purchased in the same session, for any basket size.

Generating every basket's pairs is quadratic in the size of the largest basket, so only small
baskets are exploded directly. Large baskets are probed for pairs already found in small baskets,
and are exploded, in tiles, only over the items they share with another large basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.measures import row_count
from tallyflow.operators.selection import purchases
from tallyflow.schemas import SESSION_KEY
from tallyflow.sources.scratch import materialize

TILE_ITEMS = 128

_BASKET_KEY = list(SESSION_KEY)
_PAIR_KEY = ["item_a", "item_b"]


def item_pairs(
    events: DataFrame, min_baskets: int = 2, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the item pairs that occur in at least `min_baskets` baskets, with their lift."""
    if min_baskets < 2:
        raise ValueError(f"min_baskets must be at least 2, got {min_baskets}")
    basket_items = materialize(
        purchases(events, *_BASKET_KEY, "item_id")
        .select(*_BASKET_KEY, "item_id")
        .distinct()
    )
    basket_sizes = basket_items.groupBy(*_BASKET_KEY).agg(row_count().alias("size"))
    is_large = F.col("size") > tile_items
    basket_count, large_basket_count = basket_sizes.agg(
        row_count(), F.count_if(is_large)
    ).first()

    if large_basket_count:
        large_baskets = materialize(basket_sizes.where(is_large))
        pairs = materialize(
            _small_basket_pairs(
                basket_items.join(large_baskets, _BASKET_KEY, "left_anti")
            )
        )
        pairs = _add_large_baskets(
            pairs, basket_items.join(large_baskets, _BASKET_KEY), tile_items
        )
    else:
        pairs = _small_basket_pairs(basket_items)

    pairs = pairs.where(F.col("pair_baskets") >= min_baskets)
    item_counts = materialize(basket_items.groupBy("item_id").agg(row_count()))
    for side in ("a", "b"):
        pairs = pairs.join(
            item_counts.toDF(f"item_{side}", f"{side}_baskets"), f"item_{side}"
        )
    count_product = F.col("a_baskets").cast("double") * F.col("b_baskets")
    lift = F.col("pair_baskets") * float(basket_count) / count_product
    return pairs.select(
        *_PAIR_KEY, "pair_baskets", "a_baskets", "b_baskets", lift.alias("lift")
    )


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return (
        basket_items.groupBy(*_BASKET_KEY)
        .agg(F.sort_array(F.collect_list("item_id")).alias("items"))
        .select("items", F.posexplode("items").alias("index", "item_a"))
        .select("item_a", F.explode(later_items).alias("item_b"))
        .groupBy(*_PAIR_KEY)
        .agg(row_count().alias("pair_baskets"))
    )


def _add_large_baskets(
    pairs: DataFrame, large_basket_items: DataFrame, tile_items: int
) -> DataFrame:
    """Add large-basket counts to `pairs`, including new pairs shared by two large baskets."""
    shared_flags = large_basket_items.groupBy("item_id").agg(
        (row_count() > 1).alias("is_shared")
    )
    basket_items = materialize(large_basket_items.join(shared_flags, "item_id"))
    large_basket_pairs = _tiled_pairs(
        basket_items.where("is_shared"), tile_items
    ).unionByName(_probe_pairs(pairs, basket_items))
    return (
        pairs.unionByName(large_basket_pairs.withColumn("pair_baskets", F.lit(1)))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
    )


def _tiled_pairs(basket_items: DataFrame, tile_items: int) -> DataFrame:
    """Return one row per basket and pair. Tasks process two tiles at a time, not whole baskets."""
    tiles = (
        basket_items.withColumn("tiles", F.ceil(F.col("size") / tile_items))
        .groupBy(
            *_BASKET_KEY, "tiles", F.pmod(F.xxhash64("item_id"), "tiles").alias("tile")
        )
        .agg(F.collect_list("item_id").alias("items"))
    )

    def replicate_tiles(
        items_col: str, partner_tiles: Column, tile_col: str, partner_col: str
    ) -> DataFrame:
        return tiles.select(
            *_BASKET_KEY,
            F.col("items").alias(items_col),
            F.col("tile").alias(tile_col),
            F.explode(partner_tiles).alias(partner_col),
        )

    row_tiles = replicate_tiles(
        "row_items", F.sequence("tile", F.col("tiles") - 1), "row", "column"
    )
    column_tiles = replicate_tiles(
        "column_items", F.sequence(F.lit(0), "tile"), "column", "row"
    )
    return (
        row_tiles.join(column_tiles.hint("merge"), [*_BASKET_KEY, "row", "column"])
        .withColumn("x", F.explode("row_items"))
        .withColumn("y", F.explode("column_items"))
        .where((F.col("row") != F.col("column")) | (F.col("x") < F.col("y")))
        .select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"))
    )


def _probe_pairs(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Return the `pairs` with an item in exactly one large basket that also has the other item."""
    item = F.col("item_id")
    other_item = F.when(item == F.col("item_a"), F.col("item_b")).otherwise(
        F.col("item_a")
    )
    return (
        pairs.select(*_PAIR_KEY, F.explode(F.array(*_PAIR_KEY)).alias("item_id"))
        .join(basket_items.where(~F.col("is_shared")), "item_id")
        .select(*_PAIR_KEY, *_BASKET_KEY, other_item.alias("item_id"))
        .join(basket_items, [*_BASKET_KEY, "item_id"], "left_semi")
        .select(*_PAIR_KEY)
        .distinct()
    )
