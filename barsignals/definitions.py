"""Reference SQL queries for the job results, in the DuckDB dialect.

Each package has one ``sql/<name>.sql`` per result, written for clarity rather than scale. The
queries define the expected output that the tests compare each job against. A query may select
from the input tables and from the dependencies listed on its ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_query_names() -> list[str]:
    return sorted(_load_sql_files())


def build_query_sql(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    match = _USES_PATTERN.search(_load_sql_files()[name])
    dependencies = [
        cte
        for dep in (match[1].split(", ") if match else ())
        for cte in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
