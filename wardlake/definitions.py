"""Reference SQL that defines each job's expected output independently of Spark.

The queries run on DuckDB against views named after the tables, and the tests compare each job with
its query. A `-- uses: a, b` directive lets a query select from the results of `a.sql` and `b.sql`.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_reference_jobs() -> set[str]:
    return set(_load_sql_files())


def get_reference_sql(name: str) -> str:
    """Return the reference query `name` as one statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    all_deps = [cte for dep in direct_deps for cte in _resolve_dependencies(dep)]
    return list(dict.fromkeys([*all_deps, name]))
