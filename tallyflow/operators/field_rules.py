"""Validate events against the documented field constraints, which ingestion doesn't enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.functions.events import is_event_type

Rules = Mapping[str, Mapping[str, Column]]


def documented_rules() -> Rules:
    """Return the validation predicates, keyed by event type and field."""
    id_rules = {
        "user_id": F.col("user_id").startswith("u-"),
        "session_id": F.col("session_id").startswith("s-"),
    }
    return {
        schemas.PAGEVIEW: {
            **id_rules,
            "page": F.col("page").startswith("/"),
            "duration_ms": F.col("duration_ms").between(*schemas.DURATION_RANGE_MS),
        },
        schemas.PURCHASE: {
            **id_rules,
            "item_id": F.col("item_id").rlike(r"\Aitem-[0-9]+\z"),
            "amount_usd": F.col("amount_usd").between(*schemas.AMOUNT_RANGE_USD),
            "region": F.col("region").isin(*schemas.REGIONS),
        },
        schemas.SYSTEM_ERROR: {
            "service": F.col("service").isin(*schemas.SERVICES),
            "error_code": F.col("error_code").between(*schemas.ERROR_CODE_RANGE),
            "message": F.lit(True),
            "severity": F.col("severity").isin(*schemas.SEVERITIES),
        },
    }


def count_violations(events: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Count checked, missing and violating rows, returning one row per rule even for empty input.

    All rules are counted in a single pass that shuffles one row per task.
    """
    rule_counts = []
    for event_type, field_rules in (rules or documented_rules()).items():
        matches_type = is_event_type(event_type)
        for name, predicate in field_rules.items():
            is_missing = F.col(name).isNull()
            rule_counts.append(
                F.struct(
                    F.lit(event_type).alias("event_type"),
                    F.lit(name).alias("field_name"),
                    F.count_if(matches_type).alias("checked_rows"),
                    F.count_if(matches_type & is_missing).alias("missing_rows"),
                    F.count_if(matches_type & ~is_missing & ~predicate).alias(
                        "violating_rows"
                    ),
                )
            )
    return events.agg(F.array(*rule_counts).alias("tallies")).select(
        F.inline("tallies")
    )
