"""Reference SQL queries (DuckDB dialect) for validating job output against a second engine.

Each ``.sql`` file is stored next to its job's code and may reference raw tables and other SQL
files by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query from the named SQL file and its dependencies, as topologically sorted CTEs."""
    sql_by_name = _load_sql_files()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current]))
            & sql_by_name.keys()
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
