"""Reference queries in plain DuckDB SQL, used to verify the results of the Spark plans.

There is one file per query, and ``parts/`` holds shared CTEs. A file may select from any other by
name. Writing ``{name}`` instead inlines that file and its dependencies as a subquery, so that it
can be evaluated against different raw tables.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in _SQL_FOLDER.rglob("*.sql")}


def query_names() -> list[str]:
    """Return the names of the queries that have an exact SQL equivalent."""
    return sorted(
        name for name, path in _SQL_FILES.items() if path.parent == _SQL_FOLDER
    )


def statement(name: str) -> str:
    """Build a self-contained SQL statement that runs the named query against the exported tables."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_inline_subqueries(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _SQL_FILES[name].read_text())
    dependencies = [
        cte
        for source in sources
        if source in _SQL_FILES
        for cte in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def _inline_subqueries(name: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({statement(match[1])})",
        _SQL_FILES[name].read_text(),
    )
