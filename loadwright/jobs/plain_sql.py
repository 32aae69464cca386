"""DuckDB reference queries that compute each job's expected result from views named after the input tables.

The queries share no logic with the jobs, so the two implementations cross-check each other. They parse XML with
regular expressions and are therefore only valid for simply formatted documents.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared_sql")
_SHARED_SUBQUERIES = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(_SHARED_SQL_DIR.glob("*.sql"))
}


def get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_job_sql(job: Callable) -> str:
    """Load the SQL file next to a job's module and prepend the shared subqueries it references as CTEs."""
    statement = get_sql_path(job).read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{_SHARED_SUBQUERIES[name]})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> list[str]:
    referenced = [
        name
        for name in _SHARED_SUBQUERIES
        if re.search(rf"\b(FROM|JOIN) {name}\b", statement)
    ]
    return [
        dependency
        for name in referenced
        for dependency in (*_resolve_dependencies(_SHARED_SUBQUERIES[name]), name)
    ]
