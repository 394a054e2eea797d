"""Aggregation helpers and expressions for the error rate and the dashboard's error gauge."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.times import floor_div

# Error gauge thresholds and scale maximum, in percent.
WARNING_RATE = 5.0
CRITICAL_RATE = 10.0
GAUGE_MAXIMUM = 20.0


def row_count() -> Column:
    """Count the rows in a group."""
    return F.count(F.lit(1))


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return or_zero(F.sum(value))


def bitmap_bucket(value: Column) -> Column:
    """Return the bitmap bucket index for `value`; each bucket covers 64 consecutive integers."""
    return F.shiftright(value, 6)


def bitmap_mask(value: Column) -> Column:
    """Return the bitmask for `value` within its bucket; combine masks with `F.bit_or`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp `value` to the inclusive range; null becomes `min_value`."""
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))


def error_rate(errors: Column, total: Column) -> Column:
    """Return `errors` as a percentage of `total`, rounded half-even to 2 decimal places.

    Returns 0 if there are no events. Rounding uses integer arithmetic because floating-point error
    can push an exact tie in either direction.
    """
    scaled_errors = errors.cast("decimal(19, 0)") * 10_000
    basis_points = floor_div(scaled_errors, total)
    twice_remainder = F.pmod(scaled_errors, total) * 2
    round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (basis_points % 2 != 0)
    )
    return F.when(total > 0, (basis_points + round_up.cast("long")) / 100).otherwise(
        0.0
    )


def gauge(rate: Column) -> Column:
    """Clamp `rate` to the error gauge's range; null becomes 0."""
    return clamp(rate, 0.0, GAUGE_MAXIMUM)


def health_band(rate: Column) -> Column:
    """Classify `rate` as 'ok', 'warning' or 'critical' using the gauge thresholds."""
    return (
        F.when(rate >= CRITICAL_RATE, "critical")
        .when(rate >= WARNING_RATE, "warning")
        .otherwise("ok")
    )
