"""Reference SQL queries for the reports, in DuckDB's dialect.

Each package stores its queries in a ``sql`` directory, one file per result. They prioritize
readability over scalability, and the tests validate the Spark jobs against them. A file can
declare dependencies on other queries with a ``-- uses: first, second`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _with_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys([*(n for dep in deps for n in _with_dependencies(dep)), name])
    )


def build_query(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs.

    The query expects views with the same names as the input tables.
    """
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _with_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_defined_results() -> set[str]:
    """Return the result names supported by :func:`build_query`."""
    return set(_load_statements())
