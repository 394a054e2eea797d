"""Dashboard query parameters and their validation, shared by single queries and request tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.times import DAY, HOUR, MINUTE
from tallyflow.schemas import CHART_METRICS

# Supported bucket sizes and lookbacks, keyed by the labels used in requests.
GRANULARITIES = {"5m": 5 * MINUTE, "15m": 15 * MINUTE, "1h": HOUR, "1d": DAY}
LOOKBACKS = {
    "5m": 5 * MINUTE,
    "15m": 15 * MINUTE,
    "1h": HOUR,
    "6h": 6 * HOUR,
    "24h": DAY,
}

DEFAULT_RANGE = timedelta(hours=24)
MAX_ROWS = 100


class InvalidParameter(ValueError):
    """Raised when a query fails validation; `parameter` is the name of the invalid parameter."""

    def __init__(self, parameter: str, message: str) -> None:
        super().__init__(message)
        self.parameter = parameter


@dataclass(frozen=True)
class Parameter:
    """A query parameter whose `name` matches its column in the requests table."""

    name: str
    allowed: Collection[str] | range
    default: str | int

    def resolve(self, value: str | int | None) -> str | int:
        """Return `value`, or the default if None. Raise `InvalidParameter` if it is not allowed."""
        if value is None:
            return self.default
        if type(value) is not type(self.default) or value not in self.allowed:
            raise InvalidParameter(
                self.name, f"{self.name} must be {self._choices}, got {value!r}"
            )
        return value

    def column(self) -> Column:
        """Return the parameter's column with nulls replaced by the default."""
        return F.coalesce(self.name, F.lit(self.default))

    def is_allowed(self) -> Column:
        """Return a boolean column that is true where the request's value is allowed."""
        if isinstance(self.allowed, range):
            return self.column().between(self.allowed[0], self.allowed[-1])
        return self.column().isin(*self.allowed)

    @property
    def _choices(self) -> str:
        if isinstance(self.allowed, range):
            return f"from {self.allowed[0]} to {self.allowed[-1]}"
        return "one of " + ", ".join(self.allowed)


METRIC = Parameter("metric", CHART_METRICS, "event_count")
GRANULARITY = Parameter("granularity", tuple(GRANULARITIES), "1h")
DIMENSION = Parameter("dimension", ("region", "event_type"), "region")
LOOKBACK = Parameter("lookback", tuple(LOOKBACKS), "1h")
ROW_LIMIT = Parameter("row_limit", range(1, MAX_ROWS + 1), 10)


def is_mean(metric: str) -> bool:
    """Return whether `metric` is averaged rather than summed."""
    return metric.startswith("avg_")
