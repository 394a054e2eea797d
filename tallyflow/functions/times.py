"""UTC time arithmetic on epoch microseconds, which no session time zone can disturb."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The accepted spelling of a time: date, 'T' or a space, seconds, optional fraction and offset.
_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)


def as_utc(moment: datetime) -> datetime:
    """`moment` in UTC. A moment without a zone is taken to be in UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def to_micros(span: timedelta) -> int:
    """The length of `span` in microseconds."""
    return span // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    """The UTC moment that lies `epoch_micros` after the epoch."""
    return EPOCH + epoch_micros * MICROSECOND


def timestamp_literal(moment: datetime) -> Column:
    """`moment` as a literal that filters can push into a scan."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(moment) - EPOCH)))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Integer division that rounds down, exact over the whole 64-bit range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def add_interval(time: Column | str, span: timedelta) -> Column:
    """`time` plus `span`, a day always being 24 hours."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(span))


def millis_between(earlier: Column | str, later: Column | str) -> Column:
    """The time from `earlier` to `later`, rounded down to whole milliseconds."""
    return floor_div(F.unix_micros(later) - F.unix_micros(earlier), 1000)


def slot(time: Column | str, width: timedelta) -> Column:
    """The number of the epoch-aligned interval of length `width` that holds `time`."""
    return floor_div(F.unix_micros(time), to_micros(width))


def time_bucket_start(number: Column, width: timedelta) -> Column:
    """When the interval with that `number` begins; the inverse of `slot`."""
    return F.timestamp_micros(number.cast("long") * to_micros(width))


def floor_time(time: Column | str, width: timedelta | Column) -> Column:
    """`time` rounded down to a multiple of `width`; a column gives the width in microseconds."""
    step = F.lit(to_micros(width)) if isinstance(width, timedelta) else width
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, step))


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of `time`."""
    return F.date_from_unix_date(slot(time, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """The Monday that begins the week of the date `day`."""
    return F.date_sub(day, F.weekday(day))


def format_interval(span: timedelta) -> str:
    """`span` in the form that windows, watermarks and triggers take."""
    return f"{to_micros(span)} microseconds"


def parse_time(text: Column) -> Column:
    """Read an ISO 8601 date and time, UTC unless it has an offset. Anything else gives null.

    A plain cast is too lenient: it accepts a bare year, and gives a bare time today's date.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    # The cast reads 'Z' three times as fast as the offset that means the same.
    shortened = F.replace(text, F.lit("+00:00"), F.lit("Z"))
    zoned = F.when(has_zone, shortened).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_TIME), zoned.try_cast("timestamp"))


def format_time(time: Column | str) -> Column:
    """`time` in UTC, cut to milliseconds, like 2026-09-01T08:05:00.120+00:00."""
    millis = floor_div(F.pmod(F.unix_micros(time), F.lit(to_micros(DAY))), 1000)

    def digits(unit: int, base: int, length: int) -> Column:
        return F.lpad((floor_div(millis, unit) % base).cast("string"), length, "0")

    clock = F.concat_ws(
        ":", digits(3_600_000, 24, 2), digits(60_000, 60, 2), digits(1000, 60, 2)
    )
    day = utc_date(time).cast("string")
    return F.concat(
        day, F.lit("T"), clock, F.lit("."), digits(1, 1000, 3), F.lit("+00:00")
    )
