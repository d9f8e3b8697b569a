"""Reference implementations of each job in plain DuckDB SQL, not optimized for scale.

The statements are in the ``sql`` directory next to each job's code. They are a readable
specification of the result, and the tests compare job output against them. A ``-- uses: a, b`` line
declares the other statements a query depends on; any other relation is a source table.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def plain_sql(name: str, *extra_roots: Path) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_roots)
        for path in root.rglob("sql/*.sql")
    }
    statements: dict[str, str] = {}

    def add_statement(statement_name: str) -> None:
        sql = sql_files[statement_name].read_text(encoding="utf-8").strip()
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_statement(dependency)
        statements.setdefault(statement_name, sql)

    add_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
