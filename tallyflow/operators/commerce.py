"""Revenue analytics: drill-down totals, top items by revenue, and purchase attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.events import or_unknown
from tallyflow.functions.measures import or_zero, row_count, sum_or_zero
from tallyflow.functions.times import DAY, week_start, add_interval, utc_date
from tallyflow.operators.funnels import Step
from tallyflow.operators.ordered import (
    MergeableAggregate,
    as_of_join,
    aggregate_following,
)
from tallyflow.operators.ranking import first_per_group, top_per_group
from tallyflow.operators.selection import (
    deduplicate_records,
    filter_event_types,
    pageviews,
    purchases,
)
from tallyflow.operators.skew import SplitWindow
from tallyflow.schemas import EVENT_ORDER, PAGEVIEW, PURCHASE, SESSION_KEY
from tallyflow.sources.scratch import materialize

PRODUCT_PAGES = "/products/"
CHECKOUT = Step(PAGEVIEW, "/checkout")
CONVERSION_WINDOW = timedelta(minutes=30)


def revenue_cube(events: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and revenue over all eight grouping sets of day, region and item.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for day, 2 for region and 1 for item.
    Distinct buyers are counted in two stages, so even the grand total avoids shuffling them all
    to a single task.
    """
    dimensions = {
        "event_date": utc_date("event_ts"),
        "region": or_unknown("region"),
        "item_id": or_unknown("item_id"),
    }
    return (
        purchases(events)
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            row_count().alias("purchase_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            sum_or_zero("amount_usd").alias("revenue_usd"),
        )
        .select(
            "rolled_up", *dimensions, "purchase_count", "buyer_count", "revenue_usd"
        )
    )


def weekly_top_items(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top items by revenue per week and region, with their share of its purchases."""
    group_keys = ["week_start", "region"]
    item_sales = materialize(
        purchases(events, "item_id")
        .groupBy(
            week_start(utc_date("event_ts")).alias("week_start"),
            or_unknown("region").alias("region"),
            "item_id",
        )
        .agg(
            row_count().alias("purchase_count"),
            sum_or_zero("amount_usd").alias("revenue_usd"),
        )
    )
    totals = item_sales.groupBy(*group_keys).agg(
        F.sum("purchase_count").alias("all_purchases")
    )
    share = (F.col("purchase_count") / F.col("all_purchases")).alias("purchase_share")
    return (
        top_per_group(
            item_sales, group_keys, [F.round("revenue_usd", 2).desc(), "item_id"], limit
        )
        .join(totals, group_keys)
        .select(
            *group_keys, "position", "item_id", "purchase_count", "revenue_usd", share
        )
    )


def attribute_purchases(events: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Attribute each purchase to the buyer's last product page view within `lookback`."""
    page = F.col("page")
    user_time_key = ["user_id", "event_ts"]
    product_views = (
        pageviews(events, "user_id")
        .where(page.startswith(PRODUCT_PAGES) & (page != PRODUCT_PAGES))
        .select(*user_time_key, "record_id", "page")
    )
    deduped_purchases = deduplicate_records(
        purchases(events), *user_time_key, "amount_usd"
    )
    deduped_views = first_per_group(product_views, user_time_key, [F.desc("record_id")])
    view = F.when(
        F.col("latest.event_ts") >= add_interval("event_ts", -lookback), F.col("latest")
    )
    window = SplitWindow.sampled(
        filter_event_types(events, [PAGEVIEW, PURCHASE]), ["user_id"], EVENT_ORDER
    )
    return as_of_join(deduped_purchases, deduped_views, window).select(
        *deduped_purchases.columns,
        view["page"].alias("product_page"),
        view["event_ts"].alias("viewed_at"),
    )


def match_checkouts(
    events: DataFrame, within: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """For each checkout message, aggregate its session's purchases up to `within` later."""
    matched = aggregate_following(
        events.where(CHECKOUT.matches()).select("message_id", *SESSION_KEY, "event_ts"),
        purchases(events).select("message_id", *SESSION_KEY, "event_ts", "amount_usd"),
        SESSION_KEY,
        "event_ts",
        within,
        purchases=MergeableAggregate(F.sum, F.lit(1)),
        first_purchase_ts=MergeableAggregate(F.min, F.col("event_ts")),
        spent=MergeableAggregate(F.sum, F.col("amount_usd")),
    )
    return matched.select(
        "message_id",
        *SESSION_KEY,
        F.col("event_ts").alias("checkout_ts"),
        or_zero("purchases").alias("purchase_count"),
        "first_purchase_ts",
        or_zero("spent").alias("spent_usd"),
        F.col("purchases").isNull().alias("abandoned"),
    )
