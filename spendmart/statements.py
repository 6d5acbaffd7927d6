"""Load the independent SQL reference implementations of the jobs, which the tests run in DuckDB.

A job's statement is stored in ``sql/<module>/<job>.sql`` next to its module. It references the source tables
by name, and may reference any other statement in the package by that statement's file name.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return the job's SQL as a self-contained query, or ``None`` if it has no SQL file."""
    module_path = Path(inspect.getfile(job))
    sql_path = module_path.parent / "sql" / module_path.stem / f"{job.__name__}.sql"
    return (
        inline_dependencies(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def inline_dependencies(statement: str) -> str:
    """Prepend the statement's dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of the statement's direct and transitive dependencies in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement)
        if name in _load_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_load_statements()[name]), name]
        )
    )
