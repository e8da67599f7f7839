"""Helpers to write column rules as Spark SQL text.

A rule built from many small `pyspark.sql.functions` calls costs one driver
to JVM round trip per call when the plan is built; the same rule written as
SQL text is parsed once. Arguments are SQL expressions (plain column names
are SQL expressions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(values) -> str:
    return ", ".join(q(v) if isinstance(v, str) else str(v) for v in values)


def expr(sql: str) -> Column:
    return F.expr(sql)


def case(branches: list[tuple[str, str]], default: str | None = None) -> str:
    """CASE WHEN cond THEN value ... [ELSE default] END from (cond, value-sql) pairs."""
    body = " ".join(f"WHEN {c} THEN {v}" for c, v in branches)
    tail = f" ELSE {default}" if default is not None else ""
    return f"CASE {body}{tail} END"
