"""Page navigation analytics: popularity, view durations, transitions and random-walk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type, when_event_type
from tallyflow.functions.measures import clamp, row_count, sum_or_zero
from tallyflow.operators.ordered import (
    MergeableAggregate,
    with_window_aggregates,
    with_group_aggregates,
    with_previous,
)
from tallyflow.operators.percentiles import exact_percentiles
from tallyflow.operators.ranking import top_overall
from tallyflow.operators.selection import pageviews, filter_user_activity
from tallyflow.operators.skew import SplitWindow
from tallyflow.operators.walks import fixed_point
from tallyflow.schemas import (
    DURATION_RANGE_MS,
    EVENT_ORDER,
    PAGEVIEW,
    PURCHASE,
    SESSION_KEY,
)
from tallyflow.sources.scratch import materialize

DAMPING = 0.85


def most_viewed_pages(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` most viewed pages with distinct users, mean duration and view share."""
    views = pageviews(events, "page")
    page_stats = views.groupBy("page").agg(
        row_count().alias("view_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )
    view_share = F.col("view_count") / views.agg(row_count()).scalar()
    top_pages = top_overall(page_stats, [F.desc("view_count"), "page"], limit)
    return top_pages.select(
        "position", *page_stats.columns, view_share.alias("view_share")
    )


def duration_percentiles(
    events: DataFrame, limit_ms: int = DURATION_RANGE_MS[1]
) -> DataFrame:
    """Compute exact p50, p95 and p99 view durations per page and check p99 against `limit_ms`."""
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    return (
        exact_percentiles(
            pageviews(events, "page"), ["page"], "duration_ms", percentiles
        )
        .withColumnRenamed("value_count", "view_count")
        .withColumn("within_limit", F.col("p99_ms") <= limit_ms)
    )


def session_paths(events: DataFrame) -> tuple[DataFrame, SplitWindow]:
    """Return the deduplicated records with their `page`, and the window ordering each session."""
    records = events.select(*SESSION_KEY, *EVENT_ORDER, "page")
    session_window = SplitWindow.sampled(records, SESSION_KEY, EVENT_ORDER)
    return session_window.distinct(records), session_window


def pageviews_with_previous(events: DataFrame) -> DataFrame:
    """Return pageviews with the ordering columns and page of the session's `previous` view."""
    views, session_window = session_paths(pageviews(events, "page", *SESSION_KEY))
    return with_previous(views, session_window, "page")


def transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct sessions and outbound share of each page-to-page transition."""
    transition_counts = materialize(
        pageviews_with_previous(events)
        .where(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.page").alias("from_page"), F.col("page").alias("to_page")
        )
        .agg(
            row_count().alias("move_count"),
            F.count_distinct(*SESSION_KEY).alias("session_count"),
        )
    )
    move_count = F.col("move_count")
    with_totals = with_group_aggregates(
        transition_counts,
        ["from_page"],
        ["to_page"],
        moves_out=MergeableAggregate(F.sum, move_count),
    )
    return with_totals.select(
        *transition_counts.columns,
        (move_count / F.col("moves_out")).alias("move_share"),
    )


def importance(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over the observed page transitions.

    Teleportation is uniform, so scores are proportional to the expected visits of random walks
    that start once on each page and stop at the first teleport. This avoids a global sum per
    iteration.
    """
    page_stats, transition_counts = _page_graph(pageviews_with_previous(events))
    edges = transition_counts.select(
        F.col("origin").alias("source"),
        F.col("page").alias("target"),
        (F.col("moves") * damping / F.col("moves_out")).alias("weight"),
    )
    expected_visits = fixed_point(
        page_stats.select(F.col("page").alias("node"), F.lit(1.0).alias("base")), edges
    )
    normalized_score = F.col("value") / expected_visits.agg(F.sum("value")).scalar()
    scores = expected_visits.select(
        F.col("node").alias("page"), normalized_score.alias("importance")
    )
    return page_stats.join(scores, "page").select(
        "page", "moves_in", "moves_out", "importance"
    )


def conversion_probability(events: DataFrame) -> DataFrame:
    """Compute the probability that a random walk from each page ends in a purchase.

    Only the views before a session's first purchase are used; they form an absorbing Markov chain.
    """
    page_stats, transition_counts = _page_graph(_steps_until_purchase(events))
    reversed_edges = transition_counts.select(
        F.col("page").alias("source"),
        F.col("origin").alias("target"),
        (F.col("moves") / F.col("view_count")).alias("weight"),
    )
    direct_conversions = reversed_edges.where(F.col("source").isNull()).select(
        F.col("target").alias("node"), F.col("weight").alias("base")
    )
    nodes = (
        page_stats.select(F.col("page").alias("node"))
        .join(direct_conversions, "node", "left")
        .fillna(0.0)
    )
    probabilities = fixed_point(nodes, reversed_edges.dropna(subset="source")).select(
        F.col("node").alias("page"),
        clamp(F.col("value"), 0.0, 1.0).alias("buy_probability"),
    )
    return page_stats.join(probabilities, "page").select(
        "page", "view_count", "buy_probability"
    )


def _steps_until_purchase(events: DataFrame) -> DataFrame:
    """Return each session's steps through its first purchase (a null `page`), with `previous`."""
    steps, session_window = session_paths(
        filter_user_activity(events, "session_id")
        .where(is_event_type(PURCHASE) | F.col("page").isNotNull())
        .withColumn("page", when_event_type(PAGEVIEW, "page"))
    )
    preceding_aggs = {
        "has_bought": MergeableAggregate(F.max, F.col("page").isNull()),
        "previous": MergeableAggregate(F.max, F.struct(*EVENT_ORDER, "page")),
    }
    steps_with_previous = with_window_aggregates(
        steps, session_window, preceding_aggs, inclusive=False
    )
    return steps_with_previous.where(~F.col("has_bought").eqNullSafe(True))


def _page_graph(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-page totals, and `origin`-to-`page` transition counts with the origin's totals."""
    move_count = F.col("moves")
    origin = F.col("previous.page").alias("origin")
    transition_counts = materialize(
        steps.groupBy(origin, "page").agg(row_count().alias("moves"))
    )
    moves_in = F.when(F.col("origin").isNotNull(), move_count)
    inbound = transition_counts.select(
        "page", move_count.alias("view_count"), moves_in.alias("moves_in")
    )
    outbound = transition_counts.select(
        F.col("origin").alias("page"), move_count.alias("moves_out")
    )
    page_stats = materialize(
        inbound.unionByName(outbound, allowMissingColumns=True)
        .dropna(subset="page")
        .groupBy("page")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("view_count", "moves_in", "moves_out")
            )
        )
    )
    return page_stats, transition_counts.join(
        page_stats.withColumnRenamed("page", "origin"), "origin"
    )
