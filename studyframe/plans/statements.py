"""DuckDB SQL equivalents of the plans, run on the raw tables to verify their results independently.

``sql/<name>.sql`` computes the same result as the plan of that name. A ``-- uses: a, b`` header on the
first line lists the queries in ``sql/shared`` that it references as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of all plans that have a SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def _parse_sql_blocks(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    header = re.match(r"-- uses: (.+)", sql)
    for cte_name in header[1].split(", ") if header else []:
        cte_sql = (_SQL_DIR / "shared" / f"{cte_name}.sql").read_text(encoding="utf-8")
        ctes |= _parse_sql_blocks(cte_sql) | {cte_name: cte_sql}
    return ctes


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the plan ``name``, including its shared CTEs."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})"
        for cte_name, cte_sql in _parse_sql_blocks(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
