"""Jobs that train models on events before a `cutoff` and evaluate them on later events."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.times import timestamp_literal
from tallyflow.models import forecast, next_page, propensity, segments
from tallyflow.models.recommendations import Recommender
from tallyflow.operators.selection import purchases
from tallyflow.plans.common import HOLDOUT_START, output_folder, write_run_report
from tallyflow.sources.parquet import next_attempt_path, read_events, write_folder
from tallyflow.sources.scratch import materialize, releases_scratch
from tallyflow.sources.stores import partition_by_user
from tallyflow.sources.tables import KeyedTable


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Forecast hourly volume per event type for the week starting at `cutoff`.

    Fits daily and weekly seasonality on `stored_events` and writes predicted and actual counts to
    `forecast/`. Reports the squared error of the model and of a previous-week naive baseline.
    """
    folder = output_folder(spark, output_dir, "traffic_forecast")
    hourly_forecast = forecast.forecast_volume(read_events(spark, data_dir), cutoff)
    hourly_forecast = write_folder(hourly_forecast, folder.path_of("forecast"))
    write_run_report(folder, **forecast.forecast_errors(hourly_forecast))
    return hourly_forecast.drop("week_earlier_count")


def next_page_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Predict a visitor's three most likely next pages, for example to prefetch them.

    Saves `model/` and returns predictions for every transition in `stored_events` from `cutoff`
    onward. Reports the hit rate of the model and of a baseline that always predicts the three most
    frequent pages.
    """
    folder = output_folder(spark, output_dir, "next_page_prediction")
    transitions = materialize(next_page.page_transitions(read_events(spark, data_dir)))
    model = next_page.fit(
        transitions.where(F.col("completed_at") < timestamp_literal(cutoff))
    )
    model = write_folder(model, folder.path_of("model"))
    predictions = next_page.predict(
        model, transitions.where(F.col("started_at") >= timestamp_literal(cutoff))
    )
    write_run_report(folder, **next_page.hit_rates(predictions))
    prediction_cols = (
        F.get("guesses", n).alias(f"guess_{n + 1}")
        for n in range(next_page.NUM_PREDICTIONS)
    )
    return predictions.select("record_id", "page", "next_page", *prediction_cols)


@releases_scratch
def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Score each session's purchase propensity at its second page view to identify buyers early.

    Saves a logistic regression to `model/`, reloads it, and writes `scores/` for the sessions in
    `stored_events` from `cutoff` onward. Reports the holdout AUC and Brier score.
    """
    folder = output_folder(spark, output_dir, "purchase_propensity")
    features = materialize(
        propensity.session_features(read_events(spark, data_dir), cutoff)
    )
    model_dir = next_attempt_path(spark, folder.path_of("model"))
    propensity.fit(features, cutoff).save(model_dir)
    model = PipelineModel.load(model_dir)
    holdout = features.where(F.col("scored_at") >= timestamp_literal(cutoff))
    scores = write_folder(propensity.score(model, holdout), folder.path_of("scores"))
    write_run_report(folder, **propensity.quality(scores))
    return scores


@releases_scratch
def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Recommend ten items to each buyer, excluding those they have already purchased.

    Trains on purchases in `stored_events` before `cutoff` and writes `recommendations/`, keyed by
    user. Reports hits on held-out purchases for the model and for a best-seller baseline.
    """
    folder = output_folder(spark, output_dir, "item_recommendations")
    purchases_df = purchases(read_events(spark, data_dir), "user_id", "item_id")
    is_train = F.col("event_ts") < timestamp_literal(cutoff)
    recommender = Recommender(purchases_df.where(is_train))
    recommendations = recommender.recommend()
    path = folder.path_of("recommendations")
    key_cols = ["user_id", "position"]
    table = KeyedTable(
        spark, path, recommendations.schema, partition_by_user(spark, path), key_cols
    ).create()
    table.replace(table.partitions(), recommendations)
    stored = table.read().select(*recommendations.columns)
    write_run_report(folder, **recommender.hits(stored, purchases_df.where(~is_train)))
    return stored


@releases_scratch
def user_segments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into five segments, from least engaged (0) to most engaged (4).

    Returns one row per user in `stored_events`, clustered by sessions, views, purchases and spend.
    Writes segment sizes and centroids to `segments/`.
    """
    folder = output_folder(spark, output_dir, "user_segments")
    profiles = materialize(segments.user_profiles(read_events(spark, data_dir)))
    assignments = segments.assign_segments(profiles)
    write_folder(segments.describe_segments(assignments), folder.path_of("segments"))
    return assignments.drop("point")
