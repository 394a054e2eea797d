"""Predict the next page using a first-order Markov model with backoff for sparse contexts.

The model stores the most likely next pages at three levels: page, site section and whole site.
Predictions are taken from these levels in that order, so a rare or unseen product page falls back
to the predictions for product pages in general.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.measures import row_count
from tallyflow.functions.text import site_section
from tallyflow.operators.navigation import pageviews_with_previous
from tallyflow.operators.ranking import top_per_group

NUM_PREDICTIONS = 3

# Minimum count for a page-level transition to take precedence over section-level transitions.
MIN_PAGE_TRANSITIONS = 3


def page_transitions(events: DataFrame) -> DataFrame:
    """Return each pair of consecutive views in a session, keyed by the first view's `record_id`."""
    return (
        pageviews_with_previous(events)
        .where(F.col("previous").isNotNull())
        .select(
            "previous.record_id",
            "previous.page",
            F.col("page").alias("next_page"),
            F.col("previous.event_ts").alias("started_at"),
            F.col("event_ts").alias("completed_at"),
        )
    )


def fit(transitions: DataFrame) -> DataFrame:
    """Fit the model by ranking the most likely `destinations` for each `level` and `context`."""
    contexts = [
        F.struct(F.lit(level).alias("level"), context.alias("context"))
        for level, context in _backoff_contexts().items()
    ]
    transition_counts = (
        transitions.select("next_page", F.inline(F.array(*contexts)))
        .groupBy("level", "context", "next_page")
        .agg(row_count().alias("moves"))
        .where((F.col("level") != "page") | (F.col("moves") >= MIN_PAGE_TRANSITIONS))
    )
    ranked_pages = F.sort_array(F.collect_list(F.struct("position", "next_page")))
    return (
        top_per_group(
            transition_counts,
            ["level", "context"],
            [F.desc("moves"), "next_page"],
            NUM_PREDICTIONS,
        )
        .groupBy("level", "context")
        .agg(ranked_pages["next_page"].alias("destinations"))
    )


def predict(model: DataFrame, views: DataFrame) -> DataFrame:
    """Add the arrays `guesses` (predictions for each `page`) and `baseline` (site-wide top pages)."""

    def get_destinations(level: str) -> DataFrame:
        return model.where(F.col("level") == level).select(
            F.col("context").alias(f"{level}_context"),
            F.col("destinations").alias(f"by_{level}"),
        )

    enriched = views
    for level in ("page", "section"):
        join_key = f"{level}_context"
        enriched = enriched.withColumn(join_key, _backoff_contexts()[level]).join(
            get_destinations(level), join_key, "left"
        )
    candidate_lists = F.array_compact(F.array("by_page", "by_section", "baseline"))
    predictions = F.slice(
        F.array_distinct(F.flatten(candidate_lists)), 1, NUM_PREDICTIONS
    )
    return enriched.withColumn(
        "baseline", get_destinations("site").select("by_site").scalar()
    ).select(*views.columns, predictions.alias("guesses"), "baseline")


def hit_rates(predictions: DataFrame) -> dict[str, float | None]:
    """Return the transition count and the model's and baseline's hit rates on `next_page`."""

    def hit_rate(prediction_column: str) -> Column:
        return F.try_divide(
            F.count_if(F.array_contains(prediction_column, F.col("next_page"))),
            row_count(),
        )

    metrics = predictions.agg(
        row_count().alias("moves"),
        hit_rate("guesses").alias("model_hit_rate"),
        hit_rate("baseline").alias("baseline_hit_rate"),
    )
    return metrics.first().asDict()


def _backoff_contexts() -> dict[str, Column]:
    return {"page": F.col("page"), "section": site_section("page"), "site": F.lit("")}
