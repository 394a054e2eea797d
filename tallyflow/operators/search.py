"""Keyword search over raw events, with an inverted index to speed up repeated searches."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.measures import or_zero, row_count
from tallyflow.functions.payloads import evaluate_once
from tallyflow.functions.text import words
from tallyflow.functions.times import from_micros, timestamp_literal, utc_date
from tallyflow.operators.parameters import MAX_ROWS, ROW_LIMIT
from tallyflow.operators.ranking import first_per_group, top_overall, top_per_group
from tallyflow.operators.requests import get_valid_requests
from tallyflow.operators.selection import deduplicate_records
from tallyflow.operators.series import filter_series
from tallyflow.operators.skew import semi_join
from tallyflow.schemas import EVENT_ORDER, SERIES_KEY
from tallyflow.sources.scratch import materialize

SEARCHED_FIELDS = ("page", "item_id", "message")

_FILTER_COLUMNS = (*EVENT_ORDER, *SERIES_KEY)
_RESULT_COLUMNS = ("record_id", "event_type", "event_ts", *SEARCHED_FIELDS)


def postings(events: DataFrame) -> DataFrame:
    """Build the inverted index: one row per word and record, with `occurrences` and filter columns.

    Postings are stored as rows rather than arrays, so frequent words are no harder to store or join
    than rare ones. Occurrences are run lengths in a record's sorted words, which avoids a shuffle.
    """

    def get_run_end(word: Column, index: Column) -> Column:
        return F.when(~word.eqNullSafe(F.get("words", index + 1)), index + 1)

    run_index, run_end = F.col("run"), F.col("end")
    return (
        deduplicate_records(events, "event_ts", *SERIES_KEY, *SEARCHED_FIELDS)
        .select(*_FILTER_COLUMNS, F.sort_array(words(*SEARCHED_FIELDS)).alias("words"))
        .withColumn("ends", F.array_compact(F.transform("words", get_run_end)))
        .select("*", F.posexplode_outer("ends").alias("run", "end"))
        .where(run_end.isNotNull())
        .select(
            F.get("words", run_end - 1).alias("word"),
            *_FILTER_COLUMNS,
            (run_end - or_zero(F.get("ends", run_index - 1))).alias("occurrences"),
            utc_date("event_ts").alias("event_date"),
        )
    )


def index_summary(index: DataFrame) -> DataFrame:
    """Return the event count, occurrence count and latest record per day and word in `index`."""
    # A fixed-width decimal instead of a struct allows hash aggregation rather than sort aggregation.
    recency = F.unix_micros("event_ts").cast(
        "decimal(19, 0)"
    ) * 2**32 * 2**32 + F.col("record_id")
    return index.groupBy("event_date", "word").agg(
        row_count().alias("event_count"),
        F.sum("occurrences").alias("occurrence_count"),
        F.max_by("record_id", recency).alias("newest_record_id"),
    )


def search_events(
    events: DataFrame,
    text: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    event_type: str | None = None,
    region: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Search valid `events` for the latest ones containing every word of `text`, ignoring case."""
    limit = ROW_LIMIT.resolve(limit)
    candidates = _filter_time_range(
        filter_series(events, event_type, region), start, end
    )
    query_terms = words(F.lit(text))
    missing_terms = F.array_except(query_terms, words(*SEARCHED_FIELDS))
    matches = candidates.where(
        (F.size(query_terms) > 0) & (F.size(missing_terms) == 0)
    ).select(*_RESULT_COLUMNS)
    return top_overall(matches.distinct(), _newest_first(), limit).select(
        "position", *_RESULT_COLUMNS
    )


def serve_searches(
    requests: DataFrame,
    events: DataFrame,
    index: DataFrame | None = None,
    identity: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Return the `search_events` results for each valid search request, keyed by `request_id`.

    Events are scanned once, joined to requests on one search term, and checked row by row for the
    remaining terms. Only each task's latest matches are shuffled. Given an inverted `index` of
    `events`, the join key is each request's rarest term, and only records containing such a term
    are tokenized. The `identity` columns identify an event and break ties in descending order.
    """
    searches = materialize(_parse_search_requests(requests))
    if index is not None:
        searches = materialize(_with_rarest_word(searches, index))
        events = semi_join(events, _candidates(searches, index))
    output_columns = [*identity, *_RESULT_COLUMNS[1:]]
    newest_first = [F.desc(name) for name in ("event_ts", *identity)]
    # Duplicates share a dense rank, so they don't displace other matches. Ranking per task keeps
    # duplicates from different tasks in separate window partitions.
    rank_in_task = F.dense_rank().over(
        Window.partitionBy("request_id", "task").orderBy(*newest_first)
    )
    top_matches = (
        evaluate_once(
            _filter_to_search_bounds(events, searches),
            "words",
            _word_set(*SEARCHED_FIELDS),
        )
        .withColumn("word", F.explode("words"))
        .join(searches, "word")
        .where(
            _passes_filters() & (F.size(F.array_except("wanted_words", "words")) == 0)
        )
        .select(
            "request_id",
            "row_limit",
            *output_columns,
            F.spark_partition_id().alias("task"),
        )
        .withColumn("rank", rank_in_task)
        .where((F.col("rank") <= MAX_ROWS) & (F.col("rank") <= F.col("row_limit")))
        .drop("task", "rank")
        .distinct()
    )
    return (
        top_per_group(top_matches, ["request_id"], newest_first, MAX_ROWS)
        .where(F.col("position") <= F.col("row_limit"))
        .select("request_id", "position", *output_columns)
    )


def _candidates(searches: DataFrame, index: DataFrame) -> DataFrame:
    """Return the `record_id` of each posting that matches a search's join key and filters."""
    matched_postings = _filter_to_search_bounds(index, searches).join(searches, "word")
    return matched_postings.where(_passes_filters()).select("record_id")


def _word_set(*text_columns: str) -> Column:
    return F.array_distinct(words(*text_columns))


def _parse_search_requests(requests: DataFrame) -> DataFrame:
    """Parse valid search requests. The join key `word` is the longest term, usually the rarest."""
    terms_with_length = F.transform(
        "wanted_words", lambda word: F.struct(F.length(word), word.alias("word"))
    )
    searches = get_valid_requests(requests, "search").select(
        "request_id",
        "row_limit",
        "range_start",
        "range_end",
        *(F.col(name).alias(f"wanted_{name}") for name in SERIES_KEY),
        _word_set("search_text").alias("wanted_words"),
    )
    return searches.withColumn("word", F.array_max(terms_with_length)["word"]).dropna(
        subset="word"
    )


def _with_rarest_word(searches: DataFrame, index: DataFrame) -> DataFrame:
    terms = searches.withColumn("word", F.explode("wanted_words"))
    matched_postings = _filter_to_search_bounds(index, searches).join(
        terms, "word", "left_semi"
    )
    term_counts = terms.join(
        matched_postings.groupBy("word").agg(row_count().alias("records")),
        "word",
        "left",
    )
    return first_per_group(term_counts, ["request_id"], ["records", "word"]).drop(
        "records"
    )


def _filter_to_search_bounds(df: DataFrame, searches: DataFrame) -> DataFrame:
    """Prune the scan with literal time bounds. A bound applies only if all `searches` set it."""

    def get_bound(name: str, outermost: Column) -> Column:
        return F.when(F.count(name) == row_count(), F.unix_micros(outermost))

    bounds = get_bound("range_start", F.min("range_start")), get_bound(
        "range_end", F.max("range_end")
    )
    bounds_row = searches.agg(*bounds).first()
    return _filter_time_range(
        df, *(None if micros is None else from_micros(micros) for micros in bounds_row)
    )


def _filter_time_range(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows from `start` to `end` inclusive, pruning any `event_date` partitions."""
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound:
            df = df.where(compare(F.col("event_ts"), timestamp_literal(bound)))
            if "event_date" in df.columns:
                df = df.where(
                    compare(F.col("event_date"), utc_date(timestamp_literal(bound)))
                )
    return df


def _passes_filters() -> Column:
    event_ts = F.col("event_ts")
    condition = event_ts.between(
        F.coalesce("range_start", event_ts), F.coalesce("range_end", event_ts)
    )
    for name in SERIES_KEY:
        filter_value = F.col(f"wanted_{name}")
        condition &= filter_value.isNull() | (filter_value == F.col(name))
    return condition


def _newest_first() -> list[Column]:
    return [F.desc(name) for name in EVENT_ORDER]
