"""Order-dependent operators that stay balanced when one key is hot.

A plain `Window.partitionBy(key)` sends every row of a key to one task. When a
single lead (an auto-dialled test lead, say) holds a large share of the rows,
that task holds up the stage. The operators here split each key's rows into
blocks along the ordering column, do the window work per (key, block), and
stitch block boundaries together with a small per-block summary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of an ordering block for integer ids that grow over time.
DEFAULT_BLOCK_WIDTH = 1 << 20


def id_block(order_col: str, width: int = DEFAULT_BLOCK_WIDTH) -> Column:
    """Block number of an integer ordering column: floor(value / width)."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def time_block(ts_col: str, width_micros: int = 7 * 86_400_000_000) -> Column:
    """Block number of a timestamp ordering column (default: one week)."""
    return F.floor(F.unix_micros(F.col(ts_col).cast("timestamp")) / F.lit(width_micros)).cast("bigint")


def _keys_match(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    conds = [(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  block: Column | None = None, prefix: str = "prev_",
                  null_safe_keys: bool = False) -> DataFrame:
    """Add `prefix + v` = value v of the row just before, per `keys`, in `order`.

    `order` must be a total order within a key. `block` must be monotone
    non-decreasing along `order`; rows of one key are windowed per block, and
    the first row of a block takes the last row of the key's nearest earlier
    block. Without `block` this is a plain `lag` over the key.
    """
    order_cols = [F.col(c) for c in order]
    if block is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        out = df
        for v in values:
            out = out.withColumn(prefix + v, F.lag(v).over(w))
        return out

    part = keys + ["_blk"]
    x = df.withColumn("_blk", block)
    w = Window.partitionBy(*part).orderBy(*order_cols)
    x = x.withColumn("_pos", F.row_number().over(w))
    for v in values:
        x = x.withColumn("_in_" + v, F.lag(v).over(w))

    tails = (x.groupBy(*part)
             .agg(F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols)).alias("_tail")))
    wb = Window.partitionBy(*keys).orderBy("_blk")
    tails = tails.select(*part, F.lag("_tail").over(wb).alias("_before"))

    xa, ta = x.alias("x"), tails.alias("t")
    joined = xa.join(ta, _keys_match(xa, ta, part, null_safe_keys), "left")
    out = joined.select(
        "x.*",
        *[F.when(F.col("x._pos") == 1, F.col("t._before")[v]).otherwise(F.col("x._in_" + v)).alias(prefix + v)
          for v in values])
    return out.drop("_blk", "_pos", *["_in_" + v for v in values])


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rn") -> DataFrame:
    """The first `n` rows per key by `order` with their 1-based position.

    The `row_number() <= n` filter lets Spark insert a partial
    WindowGroupLimit before the shuffle, so each map task sends at most `n`
    rows per key even for a hot key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One representative row per key: the first by an explicit order."""
    return top_n(df, keys, order, 1, "_rn").drop("_rn")


def best_before(df: DataFrame, keys: list[str], time: str, values: dict[str, Column], block: Column) -> DataFrame:
    """Add, under each name, the greatest `value` among the rows of the same `keys` with a strictly earlier `time`.

    A value may be a struct whose first fields say which row is best; NULL values never win. `block` must be
    monotone along `time`, with equal times in one block: the rows of a key are searched block by block, and
    only the best of each block is carried on to later ones. So a key may hold any share of the rows.
    """
    part = [*keys, "_blk"]
    x = df.withColumn("_blk", block).withColumn("_us", F.unix_micros(F.col(time).cast("timestamp")))
    for name, value in values.items():
        x = x.withColumn(f"_val_{name}", value)
    within = Window.partitionBy(*part).orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = x.groupBy(*part).agg(*[F.max(f"_val_{n}").alias(f"_top_{n}") for n in values]).select(
        *part, *[F.max(f"_top_{n}").over(earlier).alias(f"_old_{n}") for n in values])
    found = x.select("*", *[F.max(f"_val_{n}").over(within).alias(f"_new_{n}") for n in values]).join(carried, part)
    # a row of this block is later than any of the blocks before, but it need not be greater
    return found.select(*df.columns, *[F.greatest(f"_new_{n}", f"_old_{n}").alias(n) for n in values])
