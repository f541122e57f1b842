"""Reference SQL queries for validating job results on a single machine.

A job's query is stored next to its module as ``sql/<job name>.sql``, in the DuckDB dialect. It
works at row level, without the job's pre-aggregation and salting, to verify that those
optimisations do not change the result. Queries read the input tables by name and may use the shared
CTEs in ``warehouse/sql/shared``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "warehouse" / "sql" / "shared"


def get_job_sql(job: Callable) -> str | None:
    """Return a job's complete reference query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return prepend_shared_definitions(path.read_text()) if path.exists() else None


def prepend_shared_definitions(query: str) -> str:
    """Prepend the shared CTEs that a query references, directly or transitively."""
    shared_ctes = {
        path.stem: path.read_text() for path in _SHARED_SQL_DIR.glob("*.sql")
    }
    used_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_ctes and name not in used_ctes:
                collect_dependencies(shared_ctes[name])
                used_ctes[name] = shared_ctes[name]

    collect_dependencies(query)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in used_ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if used_ctes else query
