"""Streaming jobs over the interaction log.

Copies of a call (same id) may arrive in any batch, arbitrarily late, so no
watermark can bound the de-duplication state: the streaming dedupe keeps one
entry per call id in the state store (use the RocksDB provider at scale).
Progress and state live in the checkpoint folder, so a restarted query
neither loses nor repeats a call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.text import call_seconds
from leadflow.functions.timeutil import local_date
from leadflow.operators.calls import CALL_COLUMNS
from leadflow.session import work_dir
from leadflow.sources.tables import table_path
from leadflow.streaming.sources import read_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def new_calls(stream: DataFrame, *columns: str | Column) -> DataFrame:
    """First arrival of every call id, with the `columns` and its talk seconds.

    They are taken before the calls are dealt by id, so that nothing else of a call is moved.
    """
    return stream.select("id", *columns, call_seconds().alias("seconds")).dropDuplicates(["id"])


def start_call_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each new call once to the Parquet table at `target` (exactly-once file sink)."""
    _use_rocksdb(spark)
    w = (new_calls(read_stream(spark, source, max_files_per_trigger), *[c for c in CALL_COLUMNS if c != "id"])
         .writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(target)


def call_log_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drain the interaction log through the ingest stream; return the written call table."""
    root = out_dir or work_dir(spark, "call-ingest")
    q = start_call_ingest(spark, table_path(base_dir, "call_log"), f"{root}/calls", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/calls")


def call_increments(calls: DataFrame) -> DataFrame:
    """Per (local day, service, lead): new calls, connected calls, talk seconds."""
    sec = F.col("seconds")
    return calls.groupBy("day", "service", "lead_id").agg(
        F.count("id").alias("calls"), F.count_if(F.coalesce(sec > 10, F.lit(False))).alias("connected"),
        F.sum(sec).alias("seconds"))


def start_daily_call_counts(spark: SparkSession, source: str, root: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write the increments of each micro-batch under `root/increments/batch=<id>`.

    A rerun of a batch after a failure overwrites its own folder with the same
    rows, so the increments table never counts a batch twice.
    """
    _use_rocksdb(spark)
    inc_root = f"{root.rstrip('/')}/increments"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        call_increments(batch).write.mode("overwrite").parquet(f"{inc_root}/batch={batch_id}")

    calls = new_calls(read_stream(spark, source, max_files_per_trigger),
                      local_date("created_at").alias("day"), "service", "lead_id")
    w = (calls.writeStream
         .foreachBatch(write_batch).option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def daily_call_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current per-day counts from the increments written so far."""
    inc = spark.read.parquet(f"{root.rstrip('/')}/increments")
    return inc.groupBy("day", "service").agg(
        F.sum("calls").cast("bigint").alias("calls"), F.sum("connected").cast("bigint").alias("connected"),
        F.coalesce(F.expr("sum(seconds) div 60"), F.lit(0)).cast("bigint").alias("talk_minutes"),
        F.count_distinct("lead_id").alias("leads"))


def daily_call_counts_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drain the interaction log through the daily-counts stream; return the per-day counts."""
    root = out_dir or work_dir(spark, "daily-calls")
    start_daily_call_counts(spark, table_path(base_dir, "call_log"), root).awaitTermination()
    return daily_call_counts(spark, root)


DAILY_CALL_COUNTS_STREAM_SQL = r"""
WITH c AS (
  SELECT DISTINCT id, lead_id, service, created_at,
    CASE WHEN service IN ('OZONETEL', 'CALL_LOGGER') AND status = 'COMPLETED'
              AND regexp_full_match(call_duration, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN CAST(split_part(call_duration, ':', 1) AS BIGINT) * 3600
              + CAST(split_part(call_duration, ':', 2) AS BIGINT) * 60 + CAST(split_part(call_duration, ':', 3) AS BIGINT)
         WHEN service = 'KNOWLARITY' AND status = 'Connected'
              AND regexp_full_match(duration, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 3600
              + CAST(split_part(duration, ':', 2) AS BIGINT) * 60 + CAST(split_part(duration, ':', 3) AS BIGINT)
         WHEN service = 'SALES_TRAIL' AND status = 'ANSWERED' THEN TRY_CAST(duration AS BIGINT) END AS seconds
  FROM call_log)
SELECT CAST(created_at + INTERVAL 330 MINUTE AS DATE) AS day, service, count(*) AS calls,
  count(*) FILTER (WHERE seconds > 10) AS connected, CAST(coalesce(floor(sum(seconds) / 60), 0) AS BIGINT)
    AS talk_minutes, count(DISTINCT lead_id) AS leads
FROM c GROUP BY 1, 2
"""
