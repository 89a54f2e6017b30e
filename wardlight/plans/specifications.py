"""Load the reference SQL statements that specify the expected query results."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def list_specification_names() -> list[str]:
    """Return the names of all ``.sql`` files, covering both queries and their shared CTEs."""
    return sorted(_SQL_FILES)


def load_specification(name: str) -> str:
    """Load one of this package's ``.sql`` files as a self-contained statement."""
    return with_dependencies(_SQL_FILES[name].read_text())


def with_dependencies(statement: str) -> str:
    """Prepend a CTE for each ``.sql`` file the statement references, directly or transitively."""
    ctes: dict[str, str] = {}

    def visit(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _SQL_FILES and name not in ctes:
                dependency_sql = _SQL_FILES[name].read_text()
                visit(dependency_sql)
                ctes[name] = dependency_sql

    visit(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
