"""Load the queries' equivalent DuckDB ``.sql`` files, which read views named after the raw tables.

A file declares its dependencies with a directive such as ``-- uses: lot_lookup, silver_requests``,
and they are prepended as common table expressions (CTEs). ``feed_versions AS snapshot`` overrides
``snapshot`` with ``feed_versions`` in everything that follows.
"""

from collections.abc import Set
from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def load_sql(name: str) -> str:
    """Load the named SQL file as a self-contained statement."""
    return prepend_dependencies(_find_sql_files()[name].read_text())


def prepend_dependencies(
    statement: str,
    defined_ctes: Set[str] = frozenset(),
    overrides: Set[str] = frozenset(),
) -> str:
    """Prepend the statement's dependencies as CTEs, skipping any already in scope (``defined_ctes``)."""
    ctes = []
    for dependency in _parse_dependencies(statement):
        name, _, alias = dependency.partition(" AS ")
        if name in defined_ctes and not alias:
            continue
        body = prepend_dependencies(
            _find_sql_files()[name].read_text(), defined_ctes, overrides
        )
        ctes.append(f"{alias or name} AS (\n{body})")
        if alias:
            # Earlier CTEs may reference the overridden definition, so they must be redefined.
            defined_ctes = overrides = overrides | {alias}
        else:
            defined_ctes = defined_ctes | {name}
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _parse_dependencies(statement: str) -> list[str]:
    lines = (
        line.removeprefix(USES_DIRECTIVE)
        for line in statement.splitlines()
        if line.startswith(USES_DIRECTIVE)
    )
    return [dependency.strip() for line in lines for dependency in line.split(",")]


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
