"""Job discovery and lookup by name for the CLI."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = (
    "ingest",
    "metrics",
    "retention",
    "dashboard",
    "journeys",
    "audience",
    "commerce",
    "reliability",
    "predictions",
    "streams",
    "workflows",
)


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the public functions defined in the area's `jobs` module, in definition order."""
    module = importlib.import_module(f"tallyflow.plans.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
