"""Status audit merge and the current-status table kept up to date from the audit stream.

The clean audit copy is partitioned by the batch that first brought each row
(`batch_id=<n>`). Merging batch n writes only rows whose history_id is not
already in batches other than n, into the folder of batch n, replacing it.
Rerunning batch n therefore writes the same rows again, and replaying the
same rows as a later batch adds nothing: the merge is idempotent and the
content does not depend on batch boundaries or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.timeutil import local_time
from leadflow.operators.history import LOST, status_transitions
from leadflow.session import work_dir
from leadflow.sources.tables import has_data, read_table, table_path
from leadflow.streaming.sources import read_stream

AUDIT_COLUMNS = ["history_id", "history_date", "lead_id", "status", "is_repeated", "changed_by_id"]


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    return spark.read.parquet(audit_path).select(*AUDIT_COLUMNS)


def merge_status_batch(spark: SparkSession, batch: DataFrame, audit_path: str, batch_id: int) -> None:
    """Merge one batch of audit rows into the clean copy at `audit_path`, keyed by history_id."""
    rows = batch.select(*AUDIT_COLUMNS).dropDuplicates(["history_id"])
    if has_data(spark, audit_path):
        known = spark.read.parquet(audit_path).where(F.col("batch_id") != batch_id).select("history_id")
        rows = rows.join(known, "history_id", "left_anti")
    rows.select(*AUDIT_COLUMNS).write.mode("overwrite").parquet(f"{audit_path.rstrip('/')}/batch_id={batch_id}")


def next_batch(spark: SparkSession, audit_path: str) -> int:
    """The number after the last batch that brought rows into the copy; 0 for a new copy."""
    if not has_data(spark, audit_path):
        return 0
    last = spark.read.parquet(audit_path).agg(F.max("batch_id")).first()[0]
    return 0 if last is None else last + 1


def status_audit_merge(spark: SparkSession, base_dir: str, audit_path: str | None = None,
                       batch_id: int | None = None) -> DataFrame:
    """Merge the status audit table as one batch into the clean copy; return the copy.

    Without a batch number the rows become a new batch. Name the number only to write that batch again.
    """
    path = audit_path or f"{work_dir(spark, 'status-audit')}/audit"
    batch_id = next_batch(spark, path) if batch_id is None else batch_id
    merge_status_batch(spark, read_table(spark, base_dir, "status_history"), path, batch_id)
    return read_audit(spark, path)


def status_summary(audit: DataFrame) -> DataFrame:
    """Per lead: current status (highest id), its local time, real changes, LOST changes."""
    cur = audit.groupBy("lead_id").agg(F.max_by(F.struct("status", "history_date"), "history_id").alias("c"))
    changes = status_transitions(audit).groupBy("lead_id").agg(
        F.count("*").alias("changes"), F.count_if(F.col("status") == LOST).alias("lost_cycles"))
    return cur.join(changes, "lead_id").select(
        "lead_id", F.col("c.status").alias("current_status"), local_time("c.history_date").alias("status_since"),
        "changes", "lost_cycles")


def start_lead_status(spark: SparkSession, source: str, root: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep `root/audit` merged and `root/status` up to date for the leads each batch touches.

    For every micro-batch: merge it into the audit, recompute the summary of
    the leads present in the batch from their full audit rows, and write those
    summaries under `root/status/batch_id=<n>`. The current table takes, per
    lead, the summary of the latest batch (see `current_lead_status`).
    """
    base = root.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_status_batch(spark, batch, f"{base}/audit", batch_id)
        touched = batch.select("lead_id").distinct()
        audit = read_audit(spark, f"{base}/audit").join(touched, "lead_id", "left_semi")
        status_summary(audit).write.mode("overwrite").parquet(f"{base}/status/batch_id={batch_id}")

    w = (read_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{base}/_checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_lead_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest summary per lead across the batches written so far."""
    s = spark.read.parquet(f"{root.rstrip('/')}/status")
    latest = s.groupBy("lead_id").agg(
        F.max_by(F.struct("current_status", "status_since", "changes", "lost_cycles"), "batch_id").alias("s"))
    return latest.select("lead_id", "s.current_status", "s.status_since", "s.changes", "s.lost_cycles")


def lead_status_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drain the status audit through the current-status stream; return the current table."""
    root = out_dir or work_dir(spark, "lead-status")
    start_lead_status(spark, table_path(base_dir, "status_history"), root).awaitTermination()
    return current_lead_status(spark, root)


STATUS_AUDIT_MERGE_SQL = """
SELECT DISTINCT history_id, history_date, lead_id, status, is_repeated, changed_by_id FROM status_history
"""

LEAD_STATUS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT history_id, lead_id, history_date, status FROM status_history),
l AS (SELECT *, lag(status) OVER (PARTITION BY lead_id ORDER BY history_id) AS prev FROM d),
t AS (SELECT * FROM l WHERE prev IS NULL OR status <> prev),
c AS (SELECT lead_id, status, history_date FROM d
      QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY history_id DESC) = 1)
SELECT c.lead_id, c.status AS current_status, c.history_date + INTERVAL 330 MINUTE AS status_since,
  count(*) AS changes, count(*) FILTER (WHERE t.status = 'LOST') AS lost_cycles
FROM c JOIN t ON t.lead_id = c.lead_id
GROUP BY c.lead_id, c.status, c.history_date
"""
