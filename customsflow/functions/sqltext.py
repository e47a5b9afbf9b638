"""Column expressions that remember their SQL text.

Building an expression through the Column API costs one JVM round trip per
function call; a nested helper can cost dozens.  Helpers here build SQL text
instead and parse it once with ``F.expr``.  The returned Column carries its
text, so helpers compose without further round trips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTR = "_customsflow_sql"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_of(c) -> str | None:
    """SQL text of a column name or of a Column built by ``expr``; else None."""
    if isinstance(c, str):
        return quote(c)
    if isinstance(c, Column):
        return vars(c).get(_ATTR)
    return None


def sql_all(*cols) -> list[str] | None:
    texts = [sql_of(c) for c in cols]
    return None if any(t is None for t in texts) else texts


def expr(sql: str) -> Column:
    """``F.expr`` that keeps its text for composition."""
    col = F.expr(sql)
    vars(col)[_ATTR] = sql
    return col


def literal(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
