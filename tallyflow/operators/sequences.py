"""Sequential pattern mining over session page views, allowing gaps between matched pages.

Sequences grow one page at a time, as in PrefixSpan, but sessions are stored as rows rather than
arrays. A session has one row per frequent sequence it contains, where `done` is the earliest
position at which the match ends. The cost per session depends on the number of frequent sequences,
not on session length, so long sessions don't need to be truncated.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.measures import bitmap_mask, row_count
from tallyflow.functions.times import floor_div
from tallyflow.operators.navigation import session_paths
from tallyflow.operators.ordered import (
    MergeableAggregate,
    as_of_join,
    with_window_aggregates,
)
from tallyflow.operators.selection import pageviews
from tallyflow.operators.skew import SplitWindow
from tallyflow.schemas import SESSION_KEY
from tallyflow.sources.scratch import materialize, releases_scratch

# Positions below this limit are also stored in a bitmask, which fully covers most sessions.
_MASKED_POSITIONS = 62
_CHUNK_VIEWS = 4096


@releases_scratch
def frequent_sequences(
    events: DataFrame,
    min_share: float = 0.01,
    min_sessions: int = 5,
    max_length: int = 4,
) -> DataFrame:
    """Find sequences of 2 to `max_length` pages whose support meets `min_share` and `min_sessions`."""
    if max_length < 2:
        raise ValueError(f"max_length must be at least 2, got {max_length}")
    views = materialize(_numbered_views(events))
    spans = materialize(_page_spans(views))
    total_sessions = spans.where(F.col("first") == 1).count()
    min_support = max(
        min_sessions, math.ceil(total_sessions * Fraction(str(min_share)))
    )

    frequent_pages = _frequent(spans, ["page"], min_support)
    matches = spans.join(frequent_pages, "page").select(
        "session", "sequence", F.col("first").alias("done")
    )
    spans = spans.join(frequent_pages, "page", "left_semi")
    levels = [frequent_pages.withColumn("pages", F.array("page"))]
    for length in range(2, max_length + 1):
        prefix_matches = matches.withColumnRenamed("sequence", "prefix")
        if length == 2:
            extensions = prefix_matches.join(spans, "session")
        else:
            candidates = prefix_matches.join(
                materialize(_candidates(levels[-1])), "prefix"
            )
            extensions = candidates.join(spans, ["session", "page"])
        extensions = extensions.where(F.col("last") > F.col("done"))
        if length < max_length:
            extensions = materialize(extensions)
        frequent_extensions = _frequent(extensions, ["prefix", "page"], min_support)
        prefixes = levels[-1].select(F.col("sequence").alias("prefix"), "pages")
        extended_pages = F.array_append("pages", F.col("page"))
        levels.append(
            frequent_extensions.join(prefixes, "prefix").withColumn(
                "pages", extended_pages
            )
        )
        if length < max_length:
            matches = _advance_to_next_view(
                extensions.join(frequent_extensions, ["prefix", "page"]), views
            )

    return reduce(DataFrame.unionByName, levels[1:]).select(
        *(
            F.get("pages", index).alias(f"page_{index + 1}")
            for index in range(max_length)
        ),
        F.size("pages").alias("page_count"),
        "session_count",
    )


def _numbered_views(events: DataFrame) -> DataFrame:
    """Return each view's `page` and 1-based `position`, keyed by its session's minimum record ID."""
    views, session_window = session_paths(pageviews(events, "page", *SESSION_KEY))
    numbered = with_window_aggregates(
        views,
        session_window,
        running={"position": MergeableAggregate(F.sum, F.lit(1))},
        overall={"session": MergeableAggregate(F.min, F.col("record_id"))},
    )
    return numbered.select("session", "page", "position")


def _page_spans(views: DataFrame) -> DataFrame:
    """Return the first and last position and a bitmask of early positions per session and page."""
    return views.groupBy("session", "page").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.bit_or(_position_bit(F.col("position"))).alias("mask"),
    )


def _frequent(df: DataFrame, columns: list[str], min_support: int) -> DataFrame:
    """Return the values of `columns` that meet `min_support`, each with a unique `sequence` ID."""
    counts = df.groupBy(*columns).agg(row_count().alias("session_count"))
    frequent = counts.where(F.col("session_count") >= min_support)
    return materialize(frequent.withColumn("sequence", F.monotonically_increasing_id()))


def _candidates(level: DataFrame) -> DataFrame:
    """Generate (`prefix`, `page`) extensions whose suffix after the first page is also frequent."""
    overlap = F.size("pages") - 1
    prefixes = level.select(F.slice("pages", 2, overlap), "sequence").toDF(
        "middle", "prefix"
    )
    suffixes = level.select(F.slice("pages", 1, overlap).alias("middle"), "page")
    return prefixes.join(suffixes, "middle").select("prefix", "page")


def _advance_to_next_view(extensions: DataFrame, views: DataFrame) -> DataFrame:
    """Advance `done` to the position of the session's next view of `page`.

    This is usually the lowest set bit above `done` in the bitmask. Positions beyond the bitmask
    fall back to an as-of join in reverse order.
    """
    match_end = F.col("done")
    next_position = F.col("following")
    remaining_bits = F.col("mask").bitwiseAND(-_position_bit(match_end + 1))
    next_set_bit = F.when(
        remaining_bits != 0, F.bit_count(remaining_bits.bitwiseAND(-remaining_bits) - 1)
    )
    resolved_position = F.when(F.col("first") > match_end, F.col("first")).otherwise(
        next_set_bit
    )
    matches = materialize(
        extensions.select(
            "session",
            "sequence",
            "page",
            match_end,
            resolved_position.alias("following"),
        )
    )

    overflow_views = views.where(F.col("position") >= _MASKED_POSITIONS)
    chunk = floor_div(F.col("rewound"), _CHUNK_VIEWS)
    overflow_matches = as_of_join(
        matches.where(next_position.isNull()).withColumn("rewound", -(match_end + 1)),
        overflow_views.select("session", "page", (-F.col("position")).alias("rewound")),
        SplitWindow.fixed(["session", "page"], ["rewound"], chunk),
    )
    return (
        matches.where(next_position.isNotNull())
        .select("session", "sequence", next_position.alias("done"))
        .union(overflow_matches.select("session", "sequence", -F.col("latest.rewound")))
    )


def _position_bit(position: Column) -> Column:
    return F.when(position < _MASKED_POSITIONS, bitmap_mask(position))
