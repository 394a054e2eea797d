"""Purchase analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import baskets, commerce
from tallyflow.sources.parquet import read_events
from tallyflow.sources.scratch import releases_scratch


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a sales cube so that any slice by day, region and item is a lookup.

    Aggregates purchases, distinct buyers and revenue from `stored_events`. Rolled-up dimensions are
    null and are identified by `rolled_up`.
    """
    return commerce.revenue_cube(read_events(spark, data_dir))


def top_items_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by revenue per week and region.

    Uses the purchases in `stored_events` and includes each item's share of that week and region.
    """
    return commerce.weekly_top_items(read_events(spark, data_dir))


@releases_scratch
def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates using market basket analysis.

    One row per item pair bought together in at least two sessions of `stored_events`. A `lift`
    above 1 means the items co-occur more often than their individual popularity predicts.
    """
    return baskets.item_pairs(read_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to a product page using last-touch attribution.

    One row per purchase in `stored_events`, with the last product page the buyer viewed in the
    preceding 24 hours, if any.
    """
    return commerce.attribute_purchases(read_events(spark, data_dir))
