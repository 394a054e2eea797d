"""Search tokenization and signatures for grouping error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{Nd}]+"
_FIRST_NONBLANK_LINE = r"[^ \t\r\n][^\n]*"


def words(*texts: Column | str) -> Column:
    """Split `texts` into lowercase alphanumeric tokens, preserving order and duplicates."""
    tokens = F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(_WORD), 0)
    # Tokenize first: lowercasing can add a combining mark, which would split the token.
    return F.array_remove(F.split(F.lower(F.array_join(tokens, " ")), " "), "")


def mask_numbers(text: Column) -> Column:
    """Lowercase `text`, replace each run of digits with '#' and normalize whitespace."""
    masked = F.regexp_replace(F.lower(text), "[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, r"[ \t\r\n]+", " "))


def signature(message: Column | str) -> Column:
    """Return the first non-blank line of `message` with numbers masked, or '' if there is none."""
    return mask_numbers(
        F.regexp_extract(F.coalesce(message, F.lit("")), _FIRST_NONBLANK_LINE, 0)
    )


def site_section(page: Column | str) -> Column:
    """Extract a page's first path segment: '/products/' for any product, '/cart' for the cart."""
    return F.regexp_extract(
        F.lower(F.trim(F.coalesce(page, F.lit("")))), r"^/?[^/?#]*/?", 0
    )
