"""Forecast hourly event volume from each event type's daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions import times
from tallyflow.functions.measures import or_zero, row_count
from tallyflow.functions.times import EPOCH, HOUR, WEEK
from tallyflow.operators.selection import valid
from tallyflow.schemas import EVENT_TYPES
from tallyflow.sources.scratch import materialize

_HOURS_PER_WEEK = WEEK // HOUR

# Hourly counts in the training data are capped at this quantile.
_OUTLIER_QUANTILE = 0.98

# A day has regular traffic if it reaches this fraction of the busiest days' median volume.
_MIN_DAILY_VOLUME_RATIO = 0.1
_BUSIEST_DAYS = 5


def forecast_volume(
    events: DataFrame, start: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Return the forecast, actual and prior-week counts per event type and hour from `start`.

    The forecast is the event type's hour-of-day mean, scaled by a day-of-week factor. Each factor
    averages dozens of hours to smooth out noise, and outages and spikes are dampened first.
    Training uses all days with regular traffic before `start`, regardless of how many there are.
    It excludes outlier dates caused by clock skew and periods without data.
    """
    start_hour = (times.as_utc(start) - EPOCH) // HOUR
    end_hour = start_hour + horizon // HOUR
    hour = F.col("hour")
    hourly_counts = materialize(
        valid(events)
        .where(F.col("event_ts") < times.timestamp_literal(EPOCH + end_hour * HOUR))
        .groupBy("event_type", times.slot("event_ts", HOUR).alias("hour"))
        .agg(row_count().alias("actual_count"))
    )
    forecast_hours = events.sparkSession.range(
        start_hour, end_hour, numPartitions=1
    ).toDF("hour")
    time_spine = forecast_hours.union(
        _regular_hours(hourly_counts.where(hour < start_hour))
    ).select(F.explode(F.lit(list(EVENT_TYPES))).alias("event_type"), hour)
    prior_week_counts = hourly_counts.select(
        "event_type",
        (hour + _HOURS_PER_WEEK).alias("hour"),
        F.col("actual_count").alias("week_earlier_count"),
    )
    type_window = Window.partitionBy("event_type")
    historical_count = F.when(hour < start_hour, F.col("actual_count"))
    outlier_cap = F.percentile(historical_count, _OUTLIER_QUANTILE).over(type_window)
    historical_mean = F.avg("learned_count")
    hour_of_day_window = Window.partitionBy("event_type", F.pmod(hour, F.lit(24)))
    weekday_window = Window.partitionBy(
        "event_type", F.pmod(times.floor_div(hour, 24), F.lit(7))
    )
    weekday_ratio = F.try_divide(
        historical_mean.over(weekday_window), historical_mean.over(type_window)
    )
    weekday_factor = F.coalesce(weekday_ratio, F.lit(1.0))
    return (
        time_spine.join(hourly_counts, ["event_type", "hour"], "left")
        .join(prior_week_counts, ["event_type", "hour"], "left")
        .fillna(0)
        .withColumn(
            "learned_count",
            F.when(historical_count > outlier_cap, outlier_cap).otherwise(
                historical_count
            ),
        )
        .withColumn(
            "forecast_count",
            or_zero(historical_mean.over(hour_of_day_window) * weekday_factor),
        )
        .where(hour >= start_hour)
        .select(
            "event_type",
            times.time_bucket_start(hour, HOUR).alias("hour_start"),
            "actual_count",
            "forecast_count",
            "week_earlier_count",
        )
    )


def forecast_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors for the forecast and the prior-week baseline."""
    prediction_columns = {
        "forecast": "forecast_count",
        "baseline": "week_earlier_count",
    }
    squared_errors = (
        F.sum(F.pow(F.col(column) - F.col("actual_count"), 2)).alias(
            f"{name}_squared_error"
        )
        for name, column in prediction_columns.items()
    )
    return forecast.agg(*squared_errors).first().asDict()


def _regular_hours(hourly_counts: DataFrame) -> DataFrame:
    """Return all hours of days with regular traffic, from their earliest event to their latest."""
    day = F.col("day")
    daily_stats = hourly_counts.groupBy(
        times.floor_div(F.col("hour"), 24).alias("day")
    ).agg(
        F.sum("actual_count").alias("events"),
        F.min("hour").alias("opens"),
        F.max("hour").alias("closes"),
    )
    median_peak_volume = (
        daily_stats.orderBy(F.desc("events"))
        .limit(_BUSIEST_DAYS)
        .agg(F.median("events"))
        .first()[0]
    )
    regular_days = daily_stats.where(
        F.col("events") >= _MIN_DAILY_VOLUME_RATIO * (median_peak_volume or 0)
    )
    first_hour, last_hour = regular_days.agg(F.min("opens"), F.max("closes")).first()
    hours = regular_days.select(
        F.explode(F.sequence(day * 24, day * 24 + 23)).alias("hour")
    )
    return hours.where(F.col("hour").between(F.lit(first_hour), F.lit(last_hour)))
