"""Sets of datasets that change together: a reader sees all of one commit or nothing of it.

Data is written first, each time into a new folder. Then one small manifest file
names the folders that now make up the set. Readers take the newest complete
manifest, so they never mix two commits, and a run that stops before its
manifest changes nothing. Manifests are numbered, and a number can only be
taken once: of two runs that started from the same state, the second fails.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 64


class ConcurrentCommit(RuntimeError):
    """Another run has committed since this one read the set."""


def _path(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _manifest(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/manifest-{number:012d}.json"


def current(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number of the newest commit and the folder of each dataset; (0, {}) before the first one."""
    files, folder = _path(spark, root)
    if not files.exists(folder):
        return 0, {}
    numbers = sorted((int(name[9:-5]) for name in (s.getPath().getName() for s in files.listStatus(folder))
                      if name.startswith("manifest-") and name.endswith(".json")), reverse=True)
    for number in numbers:
        stream = files.open(_path(spark, _manifest(root, number))[1])
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        if text.endswith("\n"):  # one without its end was cut short
            return number, json.loads(text)
    return 0, {}


def commit(spark: SparkSession, root: str, paths: dict[str, str], after: int) -> int:
    """Make `paths` the set, if commit `after` is still the newest; return the new commit's number."""
    newest, _ = current(spark, root)
    files, target = _path(spark, _manifest(root, after + 1))
    if newest != after or files.exists(target):
        raise ConcurrentCommit(f"{root}: commit {after} is no longer the newest, or the next one was cut short")
    stream = files.create(target, False)
    try:
        stream.write(bytearray((json.dumps(paths, indent=1) + "\n").encode()))
    finally:
        stream.close()
    return after + 1


def new_folder(root: str) -> str:
    return f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"


def publish_bundle(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> list[str]:
    """Write the tables of a report and show them together, in place of the ones before; return their names."""
    number, _ = current(spark, root)
    folder = new_folder(root)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    commit(spark, root, {name: f"{folder}/{name}" for name in tables}, number)
    return list(tables)


def read_bundle(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the newest report."""
    return {name: spark.read.parquet(path) for name, path in current(spark, root)[1].items()}


def part_of(keys: list[str], parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(parts)).cast("int")


def write_parts(rows: DataFrame, keys: list[str], root: str) -> dict[str, str]:
    """Write `rows` in parts by the hash of `keys`; return the folder of each part that has rows."""
    folder = new_folder(root)
    rows.withColumn("_part", part_of(keys)).write.partitionBy("_part").parquet(folder)
    files, target = _path(rows.sparkSession, folder)
    names = [s.getPath().getName() for s in files.listStatus(target) if s.isDirectory()]
    return {name: f"{folder}/{name}" for name in names if name.startswith("_part=")}


def replace_changed_parts(updated: DataFrame, changed: Column, keys: list[str], root: str, number: int,
                          paths: dict[str, str]) -> int:
    """Copy on write: of the rows read from `paths`, write only the parts in which `changed` holds somewhere.

    `updated` has every row of the set in its new state, with the same `keys`. Columns whose names begin with an
    underscore are left out. Without a change there is no commit. Returns the number of parts written.
    """
    spark = updated.sparkSession
    parts = [r["_part"] for r in updated.where(changed).select(part_of(keys).alias("_part")).distinct().collect()]
    if not parts:
        return 0
    kept = [f"`{c}`" for c in updated.columns if not c.startswith("_")]
    commit(spark, root, paths | write_parts(updated.where(part_of(keys).isin(parts)).select(*kept), keys, root), number)
    return len(parts)
