"""Reference implementations of the jobs in plain DuckDB SQL.

The ``.sql`` files next to the jobs favour readability over speed, and the tests compare each job
with its reference query. A query may select from the source tables and from other queries by file
name. The directive ``-- read a as b`` substitutes query b for a in that query and its dependencies.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- read (\w+) as (\w+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a job has a reference query. Model fitting, sketch and resampling jobs do not."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained query over the source tables, with its dependencies as CTEs."""
    ctes, substitutions = {}, {}

    def add_cte(table: str) -> None:
        if table in _SQL_FILES and table not in ctes:
            sql = _SQL_FILES[substitutions.get(table, table)].read_text(
                encoding="utf-8"
            )
            substitutions.update(_SUBSTITUTION_PATTERN.findall(sql))
            for dependency in _TABLE_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[table] = f"{table} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
