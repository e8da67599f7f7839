"""Shards of nearly equal size whose equal texts stay together.

Longest-processing-time scheduling: items sorted by size, largest first, go to
the least-loaded shard, which a heap yields. The items are groups of equal
texts. There may be billions of groups, so only groups larger than a small
part of a shard are items of their own; their number is bounded because they
share the total. The rest is first thrown together by hash into a fixed number
of parcels, which stay whole as well. The schedule therefore always handles at
most 2 * shards * PARCELS items, whatever the number of rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.numbering import number_rows
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

SHARDS = 24
PARCELS = 512
#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item: largest item first, each to the shard with least load (then the lowest number)."""
    heap = [(0, s) for s in range(shards)]
    place = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heap[0]
        place[i] = shard
        heapq.heapreplace(heap, (load + sizes[i], shard))
    return place


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot): one row per row of `docs`, slots without gaps inside a shard.

    A NULL text counts as empty. Repeated rows and NULL ids are rows like any other. A group of equal
    texts that alone exceeds a fair share makes its shard larger than the others; it is not torn apart.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = rows.withColumn("parcel", F.pmod(F.xxhash64("text_hash", "text_crc32"), F.lit(shards * PARCELS)).cast(
        "int")).checkpoint()
    key = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*key, "parcel").agg(F.sum("size").alias("bytes")).checkpoint()
    limit = (groups.agg(F.sum("bytes")).first()[0] or 0) // (shards * PARCELS)
    large = groups.where(F.col("bytes") > limit).select(*key, "bytes")
    parcels = groups.where(F.col("bytes") <= limit).groupBy("parcel").agg(F.sum("bytes").alias("bytes"))

    # both lists are bounded by shards * PARCELS
    large, parcels = large.orderBy(*key).collect(), parcels.orderBy("parcel").collect()
    place = longest_first([r["bytes"] for r in large] + [r["bytes"] for r in parcels], shards)
    of_large = spark.createDataFrame(
        [(r["text_hash"], r["text_crc32"], r["size"], s) for r, s in zip(large, place, strict=False)],
        "text_hash long, text_crc32 long, size long, own_shard int")
    of_parcel = spark.createDataFrame(
        [(r["parcel"], s) for r, s in zip(parcels, place[len(large):], strict=True)], "parcel int, parcel_shard int")
    placed = (rows.join(F.broadcast(of_large), key, "left").join(F.broadcast(of_parcel), "parcel", "left")
              .select("id", "size", "text_crc32", F.coalesce("own_shard", "parcel_shard").alias("shard")))
    return number_rows(placed, "shard", "id", "slot").withColumnRenamed("id", id_col)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards' sizes are balanced in bytes."""
    placed = assign_shards(read_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
