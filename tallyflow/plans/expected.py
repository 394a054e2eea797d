"""Reference DuckDB queries that define each job's expected output from the input tables.

The queries favour clarity over scalability and share no code with the jobs, so they serve as an
independent check. Shared view definitions are in `views/`.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_VIEWS_DIR = _PLANS_DIR / "views"


def expected_sql() -> dict[str, str]:
    """Return a self-contained reference query for each job that has one, keyed by job name."""
    files = (
        path for path in sorted(_PLANS_DIR.glob("*/*.sql")) if path.parent != _VIEWS_DIR
    )
    return {path.stem: with_views(path.read_text(encoding="utf-8")) for path in files}


def with_views(statement: str) -> str:
    """Return `statement` with the shared views it depends on prepended as CTEs."""
    views = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_VIEWS_DIR.glob("*.sql"))
    }
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name, definition in views.items():
            if name not in dependencies and re.search(rf"\b{name}\b", sql):
                collect_dependencies(definition)
                dependencies[name] = definition

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
