"""Joins to dimension-like tables.

`branches` never grows (a fixed set of offices), so it is broadcast. Every
other lookup (staff grows with the business) is joined plainly and left to
Spark: the planner broadcasts it only when its measured size is under
`spark.sql.autoBroadcastJoinThreshold`, and adaptive execution re-checks that
at run time; beyond it the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.timeutil import full_name

# Tables whose size does not grow with the data.
BOUNDED_TABLES = {"branches"}


def staff_names(staff: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """staff id -> 'first last' (NULL if a part is NULL), branch id and name."""
    out = staff.select(F.col("id").alias("staff_id"),
                       full_name("first_name", "last_name").alias("staff_name"),
                       F.col("branch_id").alias("staff_branch_id"),
                       "is_active", "is_counsellor")
    if branches is not None:
        b = F.broadcast(branches.select(F.col("id").alias("staff_branch_id"),
                                        F.col("name").alias("staff_branch")))
        out = out.join(b, "staff_branch_id", "left")
    return out


def role_lookup(df: DataFrame, lookup: DataFrame, key: str, fk_by_role: dict[str, str],
                cols: list[str]) -> DataFrame:
    """Join one lookup several times, once per role, renaming its columns to `<role>_<col>`."""
    out = df
    for role, fk in fk_by_role.items():
        renamed = lookup.select(F.col(key).alias(f"_{role}_key"),
                                *[F.col(c).alias(f"{role}_{c}") for c in cols])
        out = out.join(renamed, out[fk] == renamed[f"_{role}_key"], "left").drop(f"_{role}_key")
    return out


def branch_names(branches: DataFrame) -> DataFrame:
    return F.broadcast(branches.select(F.col("id").alias("_branch_id"), F.col("name").alias("branch_name")))


def flag_pivot(df: DataFrame, key: str, col: str, sets: dict[str, list]) -> DataFrame:
    """Per key, 0/1 flags: 1 if any row has `col` in the flag's set.

    Rows outside the union of all sets are dropped first, so only keys with
    at least one relevant row appear.
    """
    union = sorted({v for vals in sets.values() for v in vals})
    rows = df.where(F.col(col).isin(*union))
    return rows.groupBy(key).agg(*[
        F.max(F.when(F.col(col).isin(*vals), 1).otherwise(0)).alias(name) for name, vals in sets.items()])


def has_any(df: DataFrame, key: str, col: str, values: list, out_key: str, flag: str) -> DataFrame:
    """Distinct keys that have a row with `col` in values, with a constant True flag."""
    return (df.where(F.col(col).isin(*values)).select(F.col(key).alias(out_key)).distinct()
            .withColumn(flag, F.lit(True)))
