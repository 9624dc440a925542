"""DuckDB reference queries for validating each job's output against a second engine.

The queries in the ``sql`` directory are written for readability, using range joins and unbounded
windows that the jobs themselves avoid. A query can select from another by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def names() -> frozenset[str]:
    """Return the names of all reference queries."""
    return frozenset(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load(name: str) -> str:
    """Load the named reference query as a single statement that reads only the input tables."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for table_name in _TABLE_NAME.findall(sql):
            if table_name in names() and table_name not in dependencies:
                statement = (_SQL_DIR / f"{table_name}.sql").read_text(encoding="utf-8")
                collect_dependencies(statement)
                dependencies[table_name] = statement

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\n{query}" if dependencies else query
