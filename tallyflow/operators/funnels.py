"""Ordered funnel analysis, where each step must occur strictly after the previous one."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type
from tallyflow.functions.times import millis_between, utc_date
from tallyflow.operators.percentiles import exact_percentiles
from tallyflow.operators.ranking import first_per_group
from tallyflow.operators.skew import SplitWindow
from tallyflow.schemas import PAGEVIEW, PURCHASE, SESSION_KEY
from tallyflow.sources.scratch import materialize


class Step(NamedTuple):
    """A funnel step, matched by `event_type` and, optionally, an exact `page`."""

    event_type: str
    page: str | None = None

    @property
    def name(self) -> str:
        """The step's display name in reports."""
        return self.page or self.event_type

    def matches(self) -> Column:
        """Return a predicate for events that match this step."""
        matches_type = is_event_type(self.event_type)
        return (
            matches_type
            if self.page is None
            else matches_type & (F.col("page") == self.page)
        )


PURCHASE_FUNNEL = (
    Step(PAGEVIEW, "/products"),
    Step(PAGEVIEW, "/cart"),
    Step(PAGEVIEW, "/checkout"),
    Step(PURCHASE),
)


def is_any_step(steps: Sequence[Step]) -> Column:
    """Return a predicate for events that match any of `steps`."""
    if not steps:
        raise ValueError("a funnel needs at least one step")
    return reduce(operator.or_, (step.matches() for step in steps))


def extract_step_events(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Step],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the keys, `event_ts` and zero-based `step` of each step match with non-null keys.

    The `carry` columns are passed through and may be null.
    """
    step_indices = F.array(
        *(F.when(step.matches(), index) for index, step in enumerate(steps))
    )
    return (
        events.where(is_any_step(steps))
        .select(*keys, *carry, "event_ts", F.explode(step_indices).alias("step"))
        .dropna(subset=[*keys, "event_ts", "step"])
    )


def compute_step_times(
    moments: DataFrame, keys: Sequence[str], step_count: int, per_moment: bool = False
) -> DataFrame:
    """Compute the `reached_at` array per key that entered the funnel; unreached steps are null.

    `moments` is the output of `extract_step_events`. To limit skew, hot keys are first split into
    time chunks, and each chunk is pruned to the few events that could affect the result.

    With `per_moment`, return the step events of all keys with their key's step times attached,
    which avoids a join by key. Rows are deduplicated by key, time and step, keeping the row that
    sorts first.
    """
    chunk = SplitWindow.sampled(moments, keys, ["event_ts"]).chunk
    if chunk is None:
        return (_step_times_per_event if per_moment else _step_times_per_key)(
            moments, keys, step_count
        )

    chunked = moments.withColumn("_chunk", chunk)
    is_hot_key = F.isnotnull("_chunk")
    regular_events = chunked.where(~is_hot_key).drop("_chunk")
    hot_events = chunked.where(is_hot_key)
    pruned_events = _prune_step_events(hot_events, keys, step_count).drop("_chunk")
    if not per_moment:
        return _step_times_per_key(
            regular_events.union(pruned_events), keys, step_count
        )

    # Safe to broadcast: sampling finds at most a few hot keys per task, regardless of row count.
    hot_times = F.broadcast(_step_times_per_key(pruned_events, keys, step_count))
    hot_results = _deduplicate_step_events(hot_events.drop("_chunk"), keys).join(
        hot_times, list(keys), "left"
    )
    return _step_times_per_event(regular_events, keys, step_count).unionByName(
        hot_results
    )


def funnel(
    events: DataFrame,
    steps: Sequence[Step] = PURCHASE_FUNNEL,
    keys: Sequence[str] = ("user_id",),
    reached: DataFrame | None = None,
) -> DataFrame:
    """Return one row per step with its user count and its step and overall conversion rates.

    Pass the output of `compute_step_times` for these events as `reached` to avoid recomputing it.
    """
    if reached is None:
        reached = compute_step_times(
            extract_step_events(events, keys, steps), keys, len(steps)
        )
    counts = F.array(
        *(F.count(F.get("reached_at", step)) for step in range(len(steps)))
    )
    index = F.col("index")
    user_count = F.col("user_count")
    return (
        reached.agg(counts.alias("counts"))
        .select("counts", F.posexplode("counts").alias("index", "user_count"))
        .select(
            (index + 1).alias("step"),
            F.get(F.lit([step.name for step in steps]), index).alias("step_name"),
            user_count,
            F.try_divide(user_count, F.get("counts", index - 1)).alias("step_rate"),
            F.try_divide(user_count, F.get("counts", 0)).alias("overall_rate"),
        )
    )


def daily_session_funnel(events: DataFrame) -> DataFrame:
    """Return session counts per purchase funnel step and median time to convert, by entry date."""
    stages = ("entered", "reached_cart", "reached_checkout", "purchased")
    step_events = extract_step_events(events, SESSION_KEY, PURCHASE_FUNNEL)
    entered_at = F.get("reached_at", 0)
    purchased_at = F.get("reached_at", len(stages) - 1)
    sessions = materialize(
        compute_step_times(step_events, SESSION_KEY, len(stages)).select(
            utc_date(entered_at).alias("entry_date"),
            F.size(F.array_compact("reached_at")).alias("steps_reached"),
            millis_between(entered_at, purchased_at).alias("convert_ms"),
        )
    )
    counts = sessions.groupBy("entry_date").agg(
        *(
            F.count_if(F.col("steps_reached") > n).alias(name)
            for n, name in enumerate(stages)
        )
    )
    medians = exact_percentiles(
        sessions, ["entry_date"], "convert_ms", {"median_convert_ms": 50}
    )
    return counts.join(medians.drop("value_count"), "entry_date", "left")


def compute_journey_times(events: DataFrame) -> DataFrame:
    """Compute purchase funnel step times for each user and each converted session.

    The user-level row covers all of the user's events and has a null `session_id`.
    """
    session_id = F.col("session_id")
    is_null_session = F.isnull("session_id")
    session_groups = F.when(is_null_session, F.array(session_id)).otherwise(
        F.array(session_id, F.lit(None))
    )
    step_events = extract_step_events(
        events, ["user_id"], PURCHASE_FUNNEL, carry=["session_id"]
    )
    step_events = step_events.withColumn("session_id", F.explode(session_groups))
    step_times = compute_step_times(step_events, SESSION_KEY, len(PURCHASE_FUNNEL))
    return step_times.where(
        is_null_session | F.get("reached_at", len(PURCHASE_FUNNEL) - 1).isNotNull()
    )


def summarize_user_journeys(
    events: DataFrame, sessions: DataFrame, reached: DataFrame | None = None
) -> DataFrame:
    """Summarize each user's first and last activity, totals and furthest funnel step.

    If the output of `compute_journey_times` is passed as `reached`, `events` only needs to contain
    the events outside any session.
    """
    if reached is None:
        reached = compute_journey_times(events)
    event_ts = F.col("event_ts")
    is_null_session = F.isnull("session_id")
    activity = events.select(
        "user_id", event_ts.alias("started_at"), event_ts.alias("ended_at")
    )
    progress = reached.select(
        "user_id",
        F.when(is_null_session, F.size(F.array_compact("reached_at"))).alias("steps"),
        (~is_null_session).alias("is_converted"),
    )
    return (
        sessions.unionByName(activity, allowMissingColumns=True)
        .unionByName(progress, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.min("started_at").alias("first_seen"),
            F.max("ended_at").alias("last_seen"),
            F.count("session_id").alias("session_count"),
            F.sum("page_count").alias("page_count"),
            F.sum("purchase_count").alias("purchase_count"),
            F.sum("total_spent_usd").alias("total_spent_usd"),
            F.max("steps").alias("furthest_step"),
            F.count_if("is_converted").alias("converted_sessions"),
        )
        .fillna(0)
    )


def _step_times_per_key(
    moments: DataFrame, keys: Sequence[str], step_count: int
) -> DataFrame:
    return (
        _with_step_times(moments, keys, step_count, [0])
        .where(
            (F.col("step") == 0)
            & (F.col("event_ts") == F.col(_step_time_column_name(0, 0)))
        )
        .select(*keys, _reached_at_array(step_count))
        .distinct()
    )


def _step_times_per_event(
    moments: DataFrame, keys: Sequence[str], step_count: int
) -> DataFrame:
    """Deduplicate events and add step times with one shuffle and one sort. Not for hot keys."""
    deduped = _deduplicate_step_events(moments.repartition(*keys), keys)
    return _with_step_times(deduped, keys, step_count, [0]).select(
        *moments.columns, _reached_at_array(step_count)
    )


def _deduplicate_step_events(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_per_group(moments, [*keys, "event_ts", "step"], moments.columns)


def _prune_step_events(
    chunked: DataFrame, keys: Sequence[str], step_count: int
) -> DataFrame:
    """Keep only the events in each chunk that advance the funnel from some entry step."""
    all_steps = range(step_count)
    chunk_keys = [*keys, "_chunk"]
    with_times = _with_step_times(
        chunked.distinct().repartition(*chunk_keys), chunk_keys, step_count, all_steps
    )
    candidate_times = [
        F.array(
            *(
                _step_time_column_name(entry_step, step)
                for entry_step in range(step + 1)
            )
        )
        for step in all_steps
    ]
    is_candidate = F.array_contains(
        F.get(F.array(*candidate_times), "step"), F.col("event_ts")
    )
    return with_times.where(is_candidate).select(*chunked.columns)


def _with_step_times(
    moments: DataFrame,
    partition_keys: Sequence[str],
    step_count: int,
    entry_steps: Sequence[int],
) -> DataFrame:
    """Add the time each step is reached within the partition, from each of `entry_steps`."""
    window = Window.partitionBy(*partition_keys)
    event_ts = F.col("event_ts")
    for step in range(step_count):
        is_step = F.col("step") == step
        conditions = {
            entry_step: (
                is_step
                if entry_step == step
                else is_step
                & (event_ts > F.col(_step_time_column_name(entry_step, step - 1)))
            )
            for entry_step in entry_steps
            if entry_step <= step
        }
        moments = moments.withColumns(
            {
                _step_time_column_name(entry_step, step): F.min(
                    F.when(condition, event_ts)
                ).over(window)
                for entry_step, condition in conditions.items()
            }
        )
    return moments


def _reached_at_array(step_count: int) -> Column:
    return F.array(
        *(_step_time_column_name(0, step) for step in range(step_count))
    ).alias("reached_at")


def _step_time_column_name(entry_step: int, step: int) -> str:
    return f"_from_{entry_step}_to_{step}"
