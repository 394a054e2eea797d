"""Jobs for session, funnel and navigation analysis.

When `archive_dir` is set, a job reads the streaming output there instead of `stored_events`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import funnels, navigation, sequences, sessions, upkeep
from tallyflow.operators.rollups import with_write_timestamp
from tallyflow.plans.common import (
    initialize_working_copy,
    output_folder,
    write_run_report,
)
from tallyflow.schemas import SESSIONS
from tallyflow.sources import stores
from tallyflow.sources.parquet import read_events, read_repartitioned, read_table
from tallyflow.sources.scratch import releases_scratch
from tallyflow.sources.streamed import events_from


def user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Summarise each session for drill-down: time span, views, purchases, spend and last page.

    Sessions are keyed by user and session ID in `stored_events`, with no inactivity timeout.
    Upserts into the keyed table `sessions/` and returns its contents.
    """
    folder = output_folder(spark, output_dir, "user_sessions")
    table = stores.session_table(spark, folder.path_of("sessions")).create()
    summaries = sessions.summarize_sessions(events_from(spark, data_dir, archive_dir))
    table.upsert(with_write_timestamp(summaries, name="written_at"))
    return table.read().select(*SESSIONS.names)


def sessions_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge a batch of messages into the session table.

    Copies `session_store` to `sessions/` and upserts sessions from `topic_messages`. Only new and
    changed rows are written, with a new write timestamp. `loaded_messages/` tracks processed
    messages so that reruns on the same directory do not double-count.
    """
    folder = output_folder(spark, output_dir, "sessions_merge")
    table = stores.session_table(spark, folder.path_of("sessions")).create()
    initialize_working_copy(
        table, read_table(spark, data_dir, "session_store"), renewable=False
    )
    ledger = stores.message_ledger(spark, folder.path_of("loaded_messages")).create()
    messages = read_repartitioned(spark, data_dir, "topic_messages")
    write_run_report(
        folder, changed_sessions=upkeep.load_sessions(table, ledger, messages)
    )
    return table.read().select(*SESSIONS.names)


def inactivity_sessions(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Sessionize events by inactivity gap, for use when session IDs are unreliable.

    A gap of over 30 minutes in a user's `stored_events` starts a new visit. Returns one row per
    visit, numbered per user, with its count of distinct session IDs.
    """
    return sessions.visits(events_from(spark, data_dir, archive_dir))


def landing_page_performance(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Aggregate session outcomes by landing page.

    Returns one row per landing page (a session's first page view) in `stored_events` with its
    sessions, bounces (no other event), sessions with a purchase, and revenue.
    """
    return sessions.landing_pages(events_from(spark, data_dir, archive_dir))


def conversion_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: Sequence[funnels.Step] = funnels.PURCHASE_FUNNEL,
    archive_dir: str | None = None,
) -> DataFrame:
    """Compute user drop-off at each step of a conversion funnel.

    Returns one row per step, by default product list, cart, checkout and purchase. A user reaches a
    step by completing it strictly after the previous one, in any session in `stored_events`.
    """
    return funnels.funnel(events_from(spark, data_dir, archive_dir), steps)


def session_funnel_daily(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Compute the daily session-level purchase funnel.

    Groups sessions in `stored_events` by the date of their first product list view. Returns one row
    per date with the number reaching each later step and the median time from that view to purchase.
    """
    return funnels.daily_session_funnel(events_from(spark, data_dir, archive_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most viewed pages in `stored_events`, with their reach and view duration."""
    return navigation.most_viewed_pages(read_events(spark, data_dir))


def page_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view duration percentiles per page and flag implausible tail values.

    Returns the exact p50, p95 and p99 from `stored_events`. A page is within the limit if its p99
    does not exceed the documented five minutes.
    """
    return navigation.duration_percentiles(read_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page-to-page transitions.

    Returns one row per pair of pages viewed consecutively within a session in `stored_events`.
    """
    return navigation.transitions(read_events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the page transition graph.

    Returns one row per page viewed within a session in `stored_events`. The scores sum to 1.
    """
    return navigation.importance(read_events(spark, data_dir))


@releases_scratch
def page_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page eventually makes a purchase.

    Models the transitions in `stored_events`, up to each session's first purchase, as a Markov
    chain with purchase and exit as absorbing states. Returns one row per page.
    """
    return navigation.conversion_probability(read_events(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent page sequences to identify candidate funnels.

    Returns one row per sequence of 2 to 4 pages viewed in order, not necessarily consecutively.
    Minimum support is 1% of the sessions in `stored_events` or five sessions, whichever is greater.
    """
    return sequences.frequent_sequences(read_events(spark, data_dir))
