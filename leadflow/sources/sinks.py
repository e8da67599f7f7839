"""Writers: whole-table replacement, versioned publication.

Nothing here deletes data it did not write in the same call.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a dataset in one job (Spark's commit protocol makes the files appear at once)."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_name() -> str:
    return "v=" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def publish_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write `df` as a new complete version under `root`; return its path.

    Readers (`read_current`) only see versions whose job committed, so the
    published table is never empty or half written while a run is going.
    Earlier versions are left in place for the owner's retention policy.
    """
    path = f"{root.rstrip('/')}/{new_version_name()}"
    write_table(df, path, fmt=fmt)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under `root`, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)
                   if s.isDirectory() and s.getPath().getName().startswith("v="))
    for name in reversed(names):
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/_SUCCESS")):
            return f"{root.rstrip('/')}/{name}"
    return None


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.format(fmt).load(path)
