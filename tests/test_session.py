"""Tests for temporary Spark config overrides with ``session_settings``."""

from __future__ import annotations

from contextlib import ExitStack

from tallyflow.session import session_settings

NAME = "spark.tallyflow.example"


def test_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(session_settings(spark, {NAME: "on"}))
        first.close()
        assert spark.conf.get(NAME, None) == "on"
    assert spark.conf.get(NAME, None) is None


def test_nested_context_restores_outer_value_on_exit(spark):
    with session_settings(spark, {NAME: "outer"}):
        with session_settings(spark, {NAME: "inner"}):
            assert spark.conf.get(NAME) == "inner"
        assert spark.conf.get(NAME) == "outer"
