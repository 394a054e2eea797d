"""Estimate each session's purchase propensity as of its second page view."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type
from tallyflow.functions.measures import clamp, or_zero, row_count
from tallyflow.functions.text import site_section
from tallyflow.functions.times import HOUR, timestamp_literal, millis_between, slot
from tallyflow.operators.ranking import top_per_group
from tallyflow.operators.selection import (
    deduplicate_records,
    pageviews,
    purchases,
    filter_user_activity,
)
from tallyflow.operators.skew import repartition_unless_skewed
from tallyflow.schemas import DURATION_RANGE_MS, EVENT_ORDER, PURCHASE, SESSION_KEY

CATEGORICAL_FEATURES = ("entry_section", "second_section")
NUMERIC_FEATURES = (
    "entry_dwell",
    "second_dwell",
    "pause",
    "earlier_sessions",
    "earlier_buying_share",
)

_HASHED_FEATURES = 1024
_TYPICAL_VIEW_MS = 10_000


def session_features(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features and labels for each session with at least two page views.

    Features are computed as of the second view. The `purchased` label considers all later events,
    while `purchased_by_cutoff` considers only those before `cutoff`.
    """
    session_key = list(SESSION_KEY)
    event_ts = F.col("event_ts")
    scored_at = F.col("scored_at")
    last_purchases = (
        purchases(events, *session_key)
        .groupBy(*session_key)
        .agg(
            F.max(event_ts).alias("last_purchase"),
            F.max(F.when(event_ts < timestamp_literal(cutoff), event_ts)).alias(
                "last_known_purchase"
            ),
        )
    )

    def is_after_scoring(ts_column: str) -> Column:
        return F.coalesce(F.col(ts_column) > scored_at, F.lit(False))

    return (
        _session_start_features(events)
        .join(last_purchases, session_key, "left")
        .withColumn("hour", slot(scored_at, HOUR))
        .join(_user_history(events), ["user_id", "hour"])
        .select(
            *session_key,
            scored_at,
            *CATEGORICAL_FEATURES,
            *NUMERIC_FEATURES,
            is_after_scoring("last_purchase").alias("purchased"),
            is_after_scoring("last_known_purchase").alias("purchased_by_cutoff"),
        )
    )


def fit(features: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit a logistic regression on sessions scored before `cutoff`, with labels as of that time."""
    training_data = features.where(
        F.col("scored_at") < timestamp_literal(cutoff)
    ).select(
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
        F.col("purchased_by_cutoff").cast("double").alias("label"),
    )
    # One featureless example per class acts as a prior, so even empty or single-class data fits.
    prior = features.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    regression = LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(
        training_data.unionByName(prior, allowMissingColumns=True)
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each session's label and `score`, the predicted purchase probability."""
    purchase_probability = F.get(vector_to_array(F.col("probability")), 1).alias(
        "score"
    )
    return model.transform(features).select(
        *SESSION_KEY, "scored_at", "purchased", purchase_probability
    )


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the total and converted session counts, Brier score and ROC AUC for `scored`."""
    labelled = scored.withColumn("label", F.col("purchased").cast("double"))
    metrics = labelled.agg(
        row_count().alias("sessions"),
        F.count_if("purchased").alias("purchased"),
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier_score"),
    ).first()
    has_both_classes = 0 < metrics.purchased < metrics.sessions
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return {
        **metrics.asDict(),
        "auc": evaluator.evaluate(labelled) if has_both_classes else None,
    }


def _session_start_features(events: DataFrame) -> DataFrame:
    """Extract section and timing features from the first two views of sessions with two or more."""
    partitioned_views = repartition_unless_skewed(
        pageviews(events, *SESSION_KEY), SESSION_KEY
    )
    views = deduplicate_records(
        partitioned_views, *SESSION_KEY, "event_ts", "page", "duration_ms"
    )
    session_window = Window.partitionBy(*SESSION_KEY).orderBy(*EVENT_ORDER)
    return (
        top_per_group(views, SESSION_KEY, EVENT_ORDER, 2)
        .withColumn(
            "entry",
            F.lag(F.struct("event_ts", "page", "duration_ms")).over(session_window),
        )
        .where(F.col("position") == 2)
        .select(
            *SESSION_KEY,
            F.col("event_ts").alias("scored_at"),
            site_section("entry.page").alias("entry_section"),
            site_section("page").alias("second_section"),
            _log_scale_duration(F.col("entry.duration_ms")).alias("entry_dwell"),
            _log_scale_duration(F.col("duration_ms")).alias("second_dwell"),
            _log_scale_duration(millis_between("entry.event_ts", "event_ts")).alias(
                "pause"
            ),
        )
    )


def _user_history(events: DataFrame) -> DataFrame:
    """Compute visit and purchase features per user and active hour, using only earlier hours."""
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_sessions, past_conversions = (
        or_zero(F.sum(name).over(history_window)) for name in ("sessions", "buying")
    )
    return (
        filter_user_activity(events, "session_id")
        .groupBy(*SESSION_KEY, slot("event_ts", HOUR).alias("hour"))
        .agg(F.bool_or(is_event_type(PURCHASE)).alias("bought"))
        .groupBy("user_id", "hour")
        .agg(row_count().alias("sessions"), F.count_if("bought").alias("buying"))
        .select(
            "user_id",
            "hour",
            F.log1p(past_sessions).alias("earlier_sessions"),
            ((past_conversions + 1) / (past_sessions + 2)).alias(
                "earlier_buying_share"
            ),
        )
    )


def _log_scale_duration(duration_ms: Column) -> Column:
    """Clamp and log-scale a duration so that typical and null durations both map to 0."""
    imputed_ms = F.coalesce(duration_ms, F.lit(_TYPICAL_VIEW_MS))
    return F.log(clamp(imputed_ms, 1000, DURATION_RANGE_MS[1]) / _TYPICAL_VIEW_MS)
