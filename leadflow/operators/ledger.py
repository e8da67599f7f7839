"""Ledgers: append only rows not yet recorded; back-fill blank statuses from a lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.timeutil import date_lit
from leadflow.operators.matching import unsent
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import has_data


def append_unsent(spark: SparkSession, new: DataFrame, ledger_path: str, match_cols: list[str],
                  distinct: bool = False) -> DataFrame:
    """Append to the ledger the rows of `new` it does not hold yet (NULL equal to NULL).

    Returns the rows selected for appending (as planned against the ledger
    before the write). Running it again with the same input appends nothing,
    because those rows are then in the ledger. The ledger's file list is
    fixed when the job is planned, so the appended files never feed back
    into the same run.
    """
    if has_data(spark, ledger_path):
        ledger = spark.read.parquet(ledger_path)
        fresh = unsent(new, ledger, match_cols, distinct).select(*ledger.columns)
    else:
        fresh = new.distinct() if distinct else new
    fresh.write.mode("append").parquet(ledger_path)
    return fresh


def append_unsent_of_day(spark: SparkSession, new: DataFrame, ledger_path: str, match_cols: list[str], day_col: str,
                         day) -> DataFrame:
    """Append the distinct rows of `new` that the ledger does not hold for `day` yet; return them.

    The ledger is partitioned by `day_col`, so only that day's rows are read, however long it grows. The same row
    may be recorded again on another day. NULL equals NULL.
    """
    ensure_checkpoint_dir(spark)
    fresh = new.select(*match_cols).distinct()
    if has_data(spark, ledger_path):
        schema = fresh.withColumn(day_col, date_lit(day)).schema  # no need to look for it in other days' files
        ledger = spark.read.schema(schema).parquet(ledger_path)
        fresh = unsent(fresh, ledger.where(F.col(day_col) == date_lit(day)), match_cols)
    fresh = fresh.checkpoint()  # what is returned is what was appended
    fresh.withColumn(day_col, date_lit(day)).write.mode("append").partitionBy(day_col).parquet(ledger_path)
    return fresh


def refund_backfill(requests: DataFrame, payments: DataFrame, as_of,
                    pairs: dict[str, tuple[str, str, str]]) -> DataFrame:
    """Fill blank refund statuses from refunded payments; stamp as_of on blank refund dates.

    `pairs` maps a name to (transaction id column, status column, date column)
    of the request rows. A blank status whose transaction id matches a payment
    with status 'refunded' (any case) takes that payment's status; then a
    blank date next to a status that now reads 'refunded' gets as_of. Values
    already present are never overwritten.
    """
    # one transaction may carry several spellings: the smallest is taken on every run
    refunded = payments.where(F.lower("status") == "refunded").groupBy("tx_id").agg(F.min("status").alias("status"))
    out = requests
    for name, (tx_col, status_col, date_col) in pairs.items():
        lk = refunded.select(F.col("tx_id").alias(f"_{name}_tx"), F.col("status").alias(f"_{name}_status"))
        out = out.join(lk, out[tx_col] == lk[f"_{name}_tx"], "left")
        blank = F.col(status_col).isNull() | (F.trim(F.col(status_col)) == "")
        out = out.withColumn(status_col, F.when(blank & F.col(f"_{name}_status").isNotNull(),
                                                F.col(f"_{name}_status")).otherwise(F.col(status_col)))
        blank_date = F.col(date_col).isNull() | (F.trim(F.col(date_col).cast("string")) == "")
        out = out.withColumn(date_col, F.when(blank_date & (F.lower(F.col(status_col)) == "refunded"),
                                              date_lit(as_of).cast("string")).otherwise(F.col(date_col)))
        out = out.drop(f"_{name}_tx", f"_{name}_status")
    return out
