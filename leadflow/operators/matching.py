"""Membership of rows in a base by either of two cleaned keys, and null-safe row difference."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_any_key(rows: DataFrame, base: DataFrame, keys: dict[str, tuple]) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (matched, unmatched): matched when any key equals a non-empty base key.

    `keys` maps a name to (row key Column, base key Column). Each base key set
    is reduced to distinct non-empty values and left-joined, so no row is
    duplicated and no key set passes through the Spark driver. Empty keys
    never match: each gets a stand-in made from its row, so that they spread
    over all tasks.
    """
    x = rows
    stand_in = F.concat(F.lit("\0"), F.xxhash64(*rows.columns).cast("string"))
    flags = []
    for name, (row_key, base_key) in keys.items():
        k, f = f"_{name}_key", f"_{name}_hit"
        known = (base.select(base_key.alias(k)).where(F.col(k).isNotNull() & (F.col(k) != "")).distinct()
                 .withColumn(f, F.lit(True)))
        x = x.withColumn(k, F.coalesce(F.nullif(row_key, F.lit("")), stand_in)).join(known, k, "left").drop(k)
        flags.append(F.coalesce(F.col(f), F.lit(False)))
    hit = reduce(lambda a, b: a | b, flags)
    x = x.withColumn("_hit", hit)
    drop = ["_hit"] + [f"_{n}_hit" for n in keys]
    return x.where(F.col("_hit")).drop(*drop), x.where(~F.col("_hit")).drop(*drop)


def unsent(new: DataFrame, ledger: DataFrame, wanted: list[str], distinct: bool = False) -> DataFrame:
    """Rows of `new` not yet in `ledger`, compared on the wanted columns both have, NULL equal to NULL.

    Raises when no wanted column is present on both sides.
    """
    cols = [c for c in wanted if c in new.columns and c in ledger.columns]
    if not cols:
        raise ValueError("no column to match on: none of the wanted columns is on both sides")
    led = ledger.select(*[F.col(c).alias(f"_l_{c}") for c in cols]).distinct()
    cond = reduce(lambda a, b: a & b, [new[c].eqNullSafe(led[f"_l_{c}"]) for c in cols])
    out = new.join(led, cond, "left_anti")
    return out.distinct() if distinct else out
