"""Reference SQL queries, written for DuckDB, that define the expected job results in tests.

A job's query is stored as `JOB.sql` next to its module and reads the data directory's tables as
views. A `{{name}}` placeholder refers to a shared query in the `functions` package.
"""

import re
import sys
from collections.abc import Callable
from importlib.resources import files


def spec_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, or None for model-based, approximate or open-ended results."""
    sql_file = files(sys.modules[job.__module__].__package__) / f"{job.__name__}.sql"
    return (
        expand_shared_sql(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_shared_sql(sql: str) -> str:
    """Recursively replace each `{{name}}` placeholder with its shared SQL as a subquery."""

    def render_subquery(match: re.Match) -> str:
        sql_file = files("tonelake.functions") / f"{match[1]}.sql"
        return f"(\n{expand_shared_sql(sql_file.read_text(encoding='utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, sql)
