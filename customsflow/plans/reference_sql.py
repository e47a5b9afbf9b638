"""DuckDB reference SQL for the queries whose result can be stated in SQL.

Each query's SQL lives in a ``.sql`` file named after it beside the query's
code in this folder.  The SQL reads the tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def all_sql() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
