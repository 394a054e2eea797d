"""Batch processing of dashboard requests in a single pass over the metrics.

Metrics are first pre-aggregated into per-window rollups that can serve any request. Requests are
then equi-joined to the rollups on the days or hours they cover. This avoids a cross join and
doesn't require either side to be small.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.measures import or_zero, sum_or_zero
from tallyflow.functions.text import words
from tallyflow.functions.times import (
    DAY,
    HOUR,
    floor_time,
    format_time,
    from_micros,
    to_micros,
    add_interval,
    slot,
)
from tallyflow.operators import parameters
from tallyflow.operators.parameters import (
    DIMENSION,
    GRANULARITY,
    LOOKBACK,
    METRIC,
    ROW_LIMIT,
)
from tallyflow.operators.ranking import top_per_group
from tallyflow.operators.series import (
    unpivot_dimensions,
    fill_gaps,
    filter_window_range,
    ranking_order,
)
from tallyflow.schemas import CHART_METRICS, SERIES_KEY
from tallyflow.sources.scratch import materialize

ENDPOINT_PARAMETERS = {
    "timeseries": (METRIC, GRANULARITY),
    "top_n": (METRIC, DIMENSION, LOOKBACK, ROW_LIMIT),
    "snapshot": (),
    "sessions": (),
    "search": (ROW_LIMIT,),
}

# Keep each metric as a sum and count until the final step, because means are not additive.
_PARTIAL_AGGREGATES = ("sum", "count")


def get_valid_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return valid requests to `endpoint`, with defaults applied and empty filters set to null."""
    endpoint_params = ENDPOINT_PARAMETERS[endpoint]
    is_valid = F.col("endpoint") == endpoint
    for parameter in endpoint_params:
        is_valid &= parameter.is_allowed()
    resolved_params = {
        parameter.name: parameter.column() for parameter in endpoint_params
    }
    filters = {name: F.when(F.col(name) != "", F.col(name)) for name in SERIES_KEY}
    return requests.where(is_valid).withColumns({**resolved_params, **filters})


def find_invalid_parameters(requests: DataFrame) -> DataFrame:
    """Return one row per request and invalid `parameter`, with the submitted `value`."""
    endpoint = F.col("endpoint")
    errors = (
        _parameter_error((endpoint == name) & ~parameter.is_allowed(), parameter.name)
        for name, endpoint_params in ENDPOINT_PARAMETERS.items()
        for parameter in endpoint_params
    )
    return _explode_errors(
        requests,
        _parameter_error(~endpoint.isin(*ENDPOINT_PARAMETERS), "endpoint"),
        *errors,
    )


def find_unmatched_filters(
    requests: DataFrame, metrics: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Find chart filters that match no metric row and requested users that have no session.

    The output schema matches `find_invalid_parameters`. An event type and region that both exist,
    but never in the same row, are reported under the parameter `series`.
    """

    def to_error_rows(
        unmatched_requests: DataFrame, parameter: str, value: Column
    ) -> DataFrame:
        return unmatched_requests.select(
            "request_id",
            "endpoint",
            F.lit(parameter).alias("parameter"),
            value.alias("value"),
        )

    known_users = sessions.select("user_id").distinct()
    unmatched_users = requests.where(F.col("endpoint") == "sessions").join(
        known_users, "user_id", "left_anti"
    )
    errors = to_error_rows(unmatched_users, "user_id", F.col("user_id"))

    known_series = materialize(metrics.select(*SERIES_KEY).distinct())
    chart_requests = individually_matched = requests.where(
        F.col("endpoint") == "timeseries"
    )
    for key_col in SERIES_KEY:
        known_values = known_series.select(key_col).distinct()
        has_filter = F.col(key_col) != ""
        unmatched_values = chart_requests.where(has_filter).join(
            known_values, key_col, "left_anti"
        )
        errors = errors.union(to_error_rows(unmatched_values, key_col, F.col(key_col)))
        individually_matched = individually_matched.where(has_filter).join(
            known_values, key_col, "left_semi"
        )
    unmatched_series = individually_matched.join(
        known_series, list(SERIES_KEY), "left_anti"
    )
    return errors.union(
        to_error_rows(unmatched_series, "series", F.concat_ws("/", *SERIES_KEY))
    )


def find_unsatisfiable_requests(requests: DataFrame) -> DataFrame:
    """Find searches with no search terms and time ranges that end before they start.

    The output schema matches `find_invalid_parameters`.
    """
    is_chart, is_search = (
        F.col("endpoint") == name for name in ("timeseries", "search")
    )
    chart_start, chart_end = _chart_range()
    start = F.when(is_chart, chart_start).when(is_search, F.col("range_start"))
    end = F.when(is_chart, chart_end).when(is_search, F.col("range_end"))
    return _explode_errors(
        requests,
        _parameter_error(
            is_search & (F.size(words("search_text")) == 0), "search_text"
        ),
        _parameter_error(
            start > end, "range", F.concat_ws("/", format_time(start), format_time(end))
        ),
    )


def answer_timeseries(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute the `series.timeseries` result for each valid request, keyed by `request_id`."""
    start, end = _chart_range()
    valid_requests = get_valid_requests(requests, "timeseries").select(
        "request_id",
        "metric",
        _duration_micros("granularity", parameters.GRANULARITIES).alias("width"),
        start.alias("start"),
        end.alias("end"),
        F.struct(*SERIES_KEY).alias("series"),
    )
    rollups = materialize(
        _series_rollups(
            _filter_to_request_bounds(metrics, valid_requests), valid_requests
        )
    )
    # A request may span centuries, so clamp it to the metrics' date range before exploding.
    day = slot("window_start", DAY)
    min_day, max_day = rollups.agg(or_zero(F.min(day)), or_zero(F.max(day))).first()
    first_day = F.greatest(slot("start", DAY), F.lit(min_day))
    last_day = F.least(slot("end", DAY), F.lit(max_day))
    buckets = (
        valid_requests.withColumn(
            "day",
            F.explode(F.when(first_day <= last_day, F.sequence(first_day, last_day))),
        )
        .join(rollups.withColumn("day", day), ["day", "series"])
        .where(F.col("window_start").between(F.col("start"), F.col("end")))
        .withColumn("bucket_start", floor_time("window_start", F.col("width")))
        .groupBy("request_id", "metric", "width", "bucket_start")
        .agg(*_requested_metric_partials())
    )
    return (
        fill_gaps(
            buckets, ["request_id", "metric"], F.col("width"), _PARTIAL_AGGREGATES
        )
        .select(
            "request_id", "bucket_start", _metric_from_partials().alias("metric_value")
        )
        .dropna(subset="metric_value")
    )


def answer_top_n(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute the `series.top_n` result for each valid request, keyed by `request_id`."""
    lookback_micros = _duration_micros("lookback", parameters.LOOKBACKS)
    valid_requests = get_valid_requests(requests, "top_n").select(
        "request_id",
        "metric",
        "dimension",
        "row_limit",
        F.timestamp_micros(F.unix_micros("requested_at") - lookback_micros).alias(
            "start"
        ),
        F.col("requested_at").alias("end"),
    )
    rollups = (
        unpivot_dimensions(_filter_to_request_bounds(metrics, valid_requests))
        .groupBy("window_start", "dimension", "group_key")
        .agg(*_partial_aggregates())
        .withColumn("hour", slot("window_start", HOUR))
    )
    group_metrics = (
        valid_requests.withColumn(
            "hour", F.explode(F.sequence(slot("start", HOUR), slot("end", HOUR)))
        )
        .join(rollups, ["hour", "dimension"])
        .where(F.col("window_start").between(F.col("start"), F.col("end")))
        .groupBy("request_id", "metric", "row_limit", "group_key")
        .agg(*_requested_metric_partials())
        .withColumn("metric_value", _metric_from_partials())
    )
    return (
        top_per_group(
            group_metrics, ["request_id"], ranking_order(), parameters.MAX_ROWS
        )
        .where(F.col("position") <= F.col("row_limit"))
        .select("request_id", "position", "group_key", "metric_value")
    )


def _parameter_error(
    condition: Column, parameter: str, value: Column | None = None
) -> Column:
    submitted_value = (F.col(parameter) if value is None else value).cast("string")
    return F.when(
        condition,
        F.struct(F.lit(parameter).alias("parameter"), submitted_value.alias("value")),
    )


def _explode_errors(requests: DataFrame, *errors: Column) -> DataFrame:
    return requests.select(
        "request_id", "endpoint", F.inline(F.array_compact(F.array(*errors)))
    )


def _chart_range() -> tuple[Column, Column]:
    default_start = add_interval("requested_at", -parameters.DEFAULT_RANGE)
    return F.coalesce("range_start", default_start), F.coalesce(
        "range_end", "requested_at"
    )


def _series_rollups(metrics: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute partial aggregates per window and `series` filter.

    As in requests, a null filter field is a wildcard. Only requested regions get their own rows.
    """
    requested_regions = requests.select(
        F.col("series.region").alias("named_region")
    ).distinct()
    wildcard = F.lit(None).cast("string")
    filters = (
        F.struct(event_type.alias("event_type"), region.alias("region"))
        for event_type in (F.col("event_type"), wildcard)
        for region in (F.col("named_region"), wildcard)
    )
    group_cols = ["window_start", "event_type", "named_region"]
    base_rollup = (
        metrics.join(
            requested_regions, F.col("region") == F.col("named_region"), "left"
        )
        .groupBy(*group_cols)
        .agg(*_partial_aggregates())
    )
    return (
        base_rollup.withColumn("series", F.explode(F.array_distinct(F.array(*filters))))
        .groupBy("window_start", "series")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in base_rollup.columns[len(group_cols) :]
            )
        )
    )


def _filter_to_request_bounds(metrics: DataFrame, requests: DataFrame) -> DataFrame:
    """Prune the metrics scan with literal time bounds that cover all request ranges."""
    start_micros, end_micros = requests.agg(
        F.unix_micros(F.min("start")), F.unix_micros(F.max("end"))
    ).first()
    if start_micros is None:
        return metrics.limit(0)
    return filter_window_range(
        metrics, from_micros(start_micros), from_micros(end_micros)
    )


def _duration_micros(label_col: str, durations: Mapping[str, timedelta]) -> Column:
    requested_label = F.col(label_col)
    cases = (
        F.when(requested_label == label, to_micros(duration))
        for label, duration in durations.items()
    )
    return F.coalesce(*cases).cast("long")


def _partial_aggregates() -> list[Column]:
    sums = [F.sum(name).cast("double").alias(f"sum_{name}") for name in CHART_METRICS]
    return sums + [F.count(name).alias(f"count_{name}") for name in CHART_METRICS]


def _requested_metric_partials() -> list[Column]:
    """Return the `sum` and `count` aggregates for each group's requested metric."""

    def select_partial(agg_name: str) -> Column:
        metric = F.col("metric")
        return F.coalesce(
            *(F.when(metric == m, F.col(f"{agg_name}_{m}")) for m in CHART_METRICS)
        )

    return [
        sum_or_zero(select_partial(agg_name)).alias(agg_name)
        for agg_name in _PARTIAL_AGGREGATES
    ]


def _metric_from_partials() -> Column:
    """Compute the requested metric's final value. With no values, a sum is 0 and a mean is null."""
    is_mean_metric = F.col("metric").isin(*filter(parameters.is_mean, CHART_METRICS))
    return F.when(is_mean_metric, F.try_divide("sum", "count")).otherwise(F.col("sum"))
