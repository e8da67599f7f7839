"""Gapless row numbers inside groups of any size, without a group ever meeting in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000


def number_rows(df: DataFrame, group: str, by: str, name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add the long column `name`: 0, 1, 2, ... within each `group`, in an order mixed by the hash of `by`.

    Rows are dealt into blocks by that hash; only the blocks' row counts are summed up in order, and each
    block numbers its own rows. `df` is read more than once, so cut its lineage first if it is costly.
    """
    rows = df.count()
    blocks = max(1, math.ceil(rows / block_rows))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(by), F.lit(blocks)))
    counts = dealt.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(group).alias("_group"), F.col("_block").alias("_b"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(F.xxhash64(by), by))
    return (dealt.withColumn("_within", within)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_b")))
            .withColumn(name, (F.col("_start") + F.col("_within") - 1).cast("long"))
            .drop("_block", "_within", "_group", "_b", "_start"))
