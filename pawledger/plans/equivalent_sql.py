"""Equivalent DuckDB SQL for the plans, written against the exported tables.

``sql/<plan>.sql`` defines the result of that plan with its default parameters. It documents the plan
and allows its results to be verified with another engine; the plans themselves never run it.
A query can reference another query, or a shared one in ``sql/shared``, as if it were a table.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def list_plans_with_sql() -> list[str]:
    return sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


def get_equivalent_sql(plan: str) -> str:
    """Return the self-contained SQL statement for the named plan."""
    return prepend_ctes((SQL_FOLDER / f"{plan}.sql").read_text())


def prepend_ctes(statement: str) -> str:
    """Prepend a CTE for each query that the statement references, directly or transitively."""
    sql_paths = {path.stem: path for path in SQL_FOLDER.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_paths and name not in ctes:
                cte_sql = sql_paths[name].read_text()
                collect_dependencies(cte_sql)
                ctes[name] = f"{name} AS (\n{cte_sql})"

    collect_dependencies(statement)
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})" if ctes else statement
