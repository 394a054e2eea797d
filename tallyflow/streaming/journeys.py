"""Streaming user journey jobs: sessions, visits, checkout outcomes and funnel progress.

A user's history is never stored as a single state store value, since a bot can make it arbitrarily
long. Data that can't be reduced to a fixed-size aggregate is stored as table rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.events import is_within_clock_skew, is_event_type
from tallyflow.functions.times import (
    DAY,
    HOUR,
    from_micros,
    format_interval,
    slot,
    time_bucket_start,
)
from tallyflow.operators import sessions
from tallyflow.operators.codec import accepted_events
from tallyflow.operators.commerce import CHECKOUT, CONVERSION_WINDOW, match_checkouts
from tallyflow.operators.funnels import (
    PURCHASE_FUNNEL,
    is_any_step,
    compute_step_times,
    extract_step_events,
)
from tallyflow.operators.rollups import with_write_timestamp
from tallyflow.operators.selection import filter_user_activity
from tallyflow.operators.skew import semi_join
from tallyflow.operators.upkeep import drop_partitions_through
from tallyflow.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    PURCHASE,
    SESSION_KEY,
    SESSION_STORE,
    STRING,
    TIMESTAMP,
    struct_of,
)
from tallyflow.sources.scratch import materialize
from tallyflow.sources.storage import Folder
from tallyflow.sources.stores import partition_by_user, session_table
from tallyflow.sources.tables import Batch, KeyedTable, Table, partition_by_date
from tallyflow.streaming.runtime import (
    LARGE_STATE_CONFIG,
    Output,
    Sink,
    StreamJob,
    get_checkpoint_dir,
    table_sink,
)
from tallyflow.streaming.windows import filter_on_time_events

STEP_TIMES = ("products_at", "cart_at", "checkout_at", "purchased_at")

FUNNEL_PROGRESS = struct_of(
    user_id=STRING, furthest_step=INT, **dict.fromkeys(STEP_TIMES, TIMESTAMP)
)

CHECKOUT_OUTCOMES = struct_of(
    message_id=LONG,
    user_id=STRING,
    session_id=STRING,
    checkout_ts=TIMESTAMP,
    purchase_count=LONG,
    first_purchase_ts=TIMESTAMP,
    spent_usd=DOUBLE,
    abandoned=BOOLEAN,
)

# Merge session windows within each task, so a hot user key isn't shuffled event by event.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def user_sessions(messages: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains the session table, independent of micro-batch boundaries.

    The state holds a fixed-size summary per session, so a batch updates only its own sessions.
    State is never evicted, because a session can resume after any period of inactivity.
    """
    summaries = with_write_timestamp(
        sessions.summarize_sessions(accepted_events(messages)), name="written_at"
    )
    table = session_table(messages.sparkSession, f"{output_dir}/sessions").create()
    sinks = [table_sink("sessions", table)]
    output = Output("user_sessions", summaries, "update", sinks, LARGE_STATE_CONFIG)
    return StreamJob([output], lambda: table.read().select(*SESSION_STORE.names))


def inactivity_sessions(
    messages: DataFrame,
    output_dir: str,
    gap: timedelta = sessions.VISIT_GAP,
    tolerance: timedelta = HOUR,
) -> StreamJob:
    """Sessionize user events into visits, each written and evicted once the watermark passes it.

    The result also includes open visits, read from the state checkpoint of the stopped job.
    """
    spark, name = messages.sparkSession, "visits"
    visits = (
        filter_on_time_events(
            filter_user_activity(accepted_events(messages)), tolerance
        )
        .groupBy("user_id", F.session_window("event_ts", format_interval(gap)))
        .agg(*sessions.span_and_counts(), sessions.total_spent())
        .drop("session_window")
    )
    partitioning = partition_by_date("start_date", "started_at")
    visits_table = Table(
        spark, f"{output_dir}/{name}", visits.schema, partitioning
    ).create()

    def read_all_visits() -> DataFrame:
        closed_visits = visits_table.read().select(*visits.columns)
        checkpoint = Folder(spark, f"{get_checkpoint_dir(output_dir)}/{name}")
        if not checkpoint.find("commits/[0-9]*"):
            return closed_visits
        # A state row holds the user, the window, and one unnamed buffer value per aggregate.
        agg_types = {field.name: field.dataType for field in visits.schema[1:]}
        state_schema = struct_of(
            user_id=STRING,
            window=struct_of(start=TIMESTAMP, end=TIMESTAMP),
            **agg_types,
        )
        state = spark.read.format("statestore").load(checkpoint.path)
        open_visits = state.select(
            F.inline(F.array(F.col("value").cast(state_schema)))
        ).drop("window")
        return closed_visits.unionByName(open_visits.fillna({"total_spent_usd": 0.0}))

    settings = LARGE_STATE_CONFIG | _MERGE_BEFORE_SHUFFLE
    output = Output(name, visits, "append", [table_sink(name, visits_table)], settings)
    return StreamJob([output], read_all_visits)


def checkout_outcomes(
    messages: DataFrame, output_dir: str, tolerance: timedelta = DAY
) -> StreamJob:
    """Match each checkout to subsequent purchases, marking it abandoned until one arrives."""
    events = (
        filter_user_activity(
            accepted_events(messages, [CHECKOUT.page, PURCHASE]), "session_id"
        )
        .where(
            is_within_clock_skew(tolerance)
            & (CHECKOUT.matches() | is_event_type(PURCHASE))
        )
        .select(
            "message_id",
            *SESSION_KEY,
            "event_type",
            "event_ts",
            "page",
            "amount_usd",
            "ingest_ts",
        )
    )
    matcher = _CheckoutMatcher(events, output_dir, tolerance)
    output = Output(
        "checkout_outcomes", events, "append", [Sink("outcomes", matcher.update)]
    )
    return StreamJob(
        [output], lambda: matcher.outcomes.read().select(*CHECKOUT_OUTCOMES.names)
    )


def funnel_progress(messages: DataFrame, output_dir: str) -> StreamJob:
    """Track each user's progress through the purchase funnel, handling out-of-order events."""
    events = (
        filter_user_activity(
            accepted_events(messages, [step.name for step in PURCHASE_FUNNEL])
        )
        .where(is_any_step(PURCHASE_FUNNEL))
        .select("user_id", "event_type", "event_ts", "page")
    )
    tracker = _FunnelTracker(messages.sparkSession, output_dir)
    output = Output(
        "funnel_progress", events, "append", [Sink("progress", tracker.update)]
    )
    return StreamJob(
        [output], lambda: tracker.progress.read().select(*FUNNEL_PROGRESS.names)
    )


class _CheckoutMatcher:
    """Stores recent checkouts and purchases, and recomputes the matches affected by each batch.

    A stream-stream join would pair every checkout with every purchase in a busy session, and would
    emit an abandoned checkout only after the full tolerance had elapsed.
    """

    def __init__(
        self, events: DataFrame, output_dir: str, tolerance: timedelta
    ) -> None:
        spark = events.sparkSession
        self._tolerance = tolerance
        path = f"{output_dir}/recent_events"
        partitioning = partition_by_date("event_date", "event_ts")
        self._recent = Table(spark, path, events.schema, partitioning).create()
        self.outcomes = KeyedTable(
            spark,
            f"{output_dir}/checkout_outcomes",
            CHECKOUT_OUTCOMES,
            partition_by_date("checkout_date", "checkout_ts"),
            ["message_id"],
        ).create()

    def update(self, batch_df: DataFrame, batch_id: Batch) -> None:
        """Process a micro-batch. Every step is idempotent, so it is safe to retry."""
        self._recent.append(batch_df, batch_id)
        self.outcomes.upsert(
            match_checkouts(materialize(self._near(batch_df))), batch_id
        )

        min_ingest_ts = from_micros(
            batch_df.agg(F.unix_micros(F.min("ingest_ts"))).first()[0]
        )
        retention_cutoff = min_ingest_ts - self._tolerance - CONVERSION_WINDOW
        drop_partitions_through(self._recent, (retention_cutoff - DAY).date())

    def _near(self, batch_df: DataFrame) -> DataFrame:
        """Return the checkouts that `batch_df` may affect, and all purchases they may match."""
        time_bucket = slot("event_ts", CONVERSION_WINDOW).alias("block")
        offsets_by_type = {CHECKOUT.event_type: (-1, 0), PURCHASE: (-1, 0, 1)}
        neighbor_buckets = (
            F.struct(
                F.lit(event_type).alias("event_type"),
                (F.col("block") + offset).alias("block"),
            )
            for event_type in offsets_by_type
            for offset in offsets_by_type[event_type]
        )
        batch_buckets = batch_df.select(*SESSION_KEY, time_bucket).distinct()
        join_keys = batch_buckets.select(
            *SESSION_KEY, F.inline(F.array(*neighbor_buckets))
        )
        bucket_starts = join_keys.select(
            time_bucket_start(F.col("block"), CONVERSION_WINDOW).alias("event_ts")
        )
        candidates = self._recent.read(self._recent.partitions_of(bucket_starts))
        return candidates.select("*", time_bucket).join(
            join_keys, join_keys.columns, "left_semi"
        )


class _FunnelTracker:
    """Stores candidate step events, and recomputes the funnel for users with new events.

    A late event can only move a step's timestamp earlier, so an event dated after its step was
    reached can never count. It is not stored, or is pruned once the step's timestamp has moved.
    The events that reached each step are retained, so recomputing needs no previous progress.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = f"{output_dir}/funnel_progress"
        partitioning = partition_by_user(spark, path)
        event_schema = struct_of(user_id=STRING, event_ts=TIMESTAMP, step=INT)
        self.progress = KeyedTable(
            spark, path, FUNNEL_PROGRESS, partitioning, ["user_id"]
        ).create()
        self._candidates = Table(
            spark,
            f"{output_dir}/funnel_events",
            event_schema,
            partitioning,
            sort_by=["user_id"],
        ).create()

    def update(self, batch_df: DataFrame, batch_id: Batch) -> None:
        """Process a micro-batch, reading only its users' buckets. Every step is idempotent."""
        step_events = extract_step_events(batch_df, ["user_id"], PURCHASE_FUNNEL)
        stored_events = materialize(
            _read_rows_for_users(self._candidates, batch_df).select(
                *step_events.columns
            )
        )
        # If the batch is already stored, its events can't be identified, so treat all as new.
        history = step_events.withColumn("is_new", F.lit(True)).union(
            stored_events.withColumn("is_new", F.lit(self._candidates.has(batch_id)))
        )
        events_with_progress = compute_step_times(
            history, ["user_id"], len(STEP_TIMES), per_moment=True
        ).select(
            *history.columns,
            F.size(F.array_compact("reached_at")).alias("furthest_step"),
            *(
                F.get("reached_at", step).alias(name)
                for step, name in enumerate(STEP_TIMES)
            ),
        )
        new_events = materialize(
            events_with_progress.where(F.col("is_new") & _can_affect_funnel())
        )

        # Progress changes when a new event reaches a step. Write it first, because an event
        # is no longer new once it is stored.
        updates = new_events.where(F.col("event_ts") == _step_reached_at()).select(
            *FUNNEL_PROGRESS.names
        )
        self.progress.upsert(updates.distinct(), batch_id)
        self._candidates.append(new_events, batch_id)

        # Prune on power-of-two batch numbers, so the total cost is that of two table rewrites.
        if batch_id.number > 1 and batch_id.number.bit_count() == 1:
            relevant_events = _filter_relevant_events(
                self._candidates.read().drop("bucket"), self.progress.read()
            )
            self._candidates.replace(
                self._candidates.partitions(), relevant_events.distinct()
            )


def _read_rows_for_users(table: Table, df: DataFrame) -> DataFrame:
    return semi_join(table.read(table.partitions_of(df)), df.select("user_id"))


def _join_progress(step_events: DataFrame, progress: DataFrame) -> DataFrame:
    return step_events.join(progress.hint("rebalance"), "user_id", "left")


def _step_reached_at() -> Column:
    """Return the time the user reached this event's funnel step, or null if not reached."""
    return F.get(F.array(*STEP_TIMES), F.col("step"))


def _can_affect_funnel() -> Column:
    return F.coalesce(F.col("event_ts") <= _step_reached_at(), F.lit(True))


def _filter_relevant_events(step_events: DataFrame, progress: DataFrame) -> DataFrame:
    return (
        _join_progress(step_events, progress)
        .where(_can_affect_funnel())
        .select(*step_events.columns)
    )
