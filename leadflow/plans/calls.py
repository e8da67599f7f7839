"""Queries over the interaction log (`call_log`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import calls as C
from leadflow.sources.sinks import write_table
from leadflow.sources.tables import read_table

HEAVY_HITTER_SHARE = 0.01


def _log(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "call_log")


def call_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per call with talk seconds under the per-service rule."""
    return C.distinct_calls(_log(spark, base_dir))


def _role_stats(spark, base_dir, role_col) -> DataFrame:
    stats = C.agent_call_stats(C.distinct_calls(_log(spark, base_dir)))
    return C.role_call_stats(stats, read_table(spark, base_dir, "leads"), role_col)


def call_stats_associate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, call counts and talk minutes of calls by the lead's own associate."""
    return _role_stats(spark, base_dir, "associate_id")


def call_stats_counsellor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, call counts and talk minutes of calls by the lead's own counsellor."""
    return _role_stats(spark, base_dir, "counsellor_id")


def call_event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, first and last call time, calls and answered calls."""
    calls = _log(spark, base_dir).select("id", "lead_id", "status", "created_at").distinct()
    return C.call_event_summary(calls)


def call_log_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw call row with its verdict (clean / quarantined) and reason."""
    return C.validate_calls(_log(spark, base_dir))


def publish_call_validation(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write clean rows and quarantined rows to two tables; return counts per reason."""
    checked = C.validate_calls(_log(spark, base_dir)).persist()
    try:
        write_table(checked.where(F.col("verdict") == "clean").drop("verdict", "reason"),
                    f"{out_dir}/calls_clean")
        write_table(checked.where(F.col("verdict") == "quarantined").drop("verdict"),
                    f"{out_dir}/calls_quarantined")
        counts = spark.read.parquet(f"{out_dir}/calls_quarantined").groupBy("reason").count()
        return counts.unionByName(
            spark.read.parquet(f"{out_dir}/calls_clean").select(F.lit("clean").alias("reason"))
            .groupBy("reason").count())
    finally:
        checked.unpersist()


def approx_distinct_leads_called(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent and local month, approximate distinct leads called and exact calls."""
    return C.approx_distinct_leads_called(_log(spark, base_dir))


def call_seconds_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service and local month, approximate median and 90th percentile talk seconds."""
    return C.call_seconds_quantiles(C.distinct_calls(_log(spark, base_dir)))


def call_heavy_hitters(spark: SparkSession, base_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Leads holding at least `share` of all call rows (e.g. auto-dialled test leads)."""
    return C.heavy_hitters(_log(spark, base_dir).select("lead_id"), "lead_id", share)


# Reference SQL (DuckDB).
_SECONDS = r"""
  CASE WHEN service IN ('OZONETEL', 'CALL_LOGGER') AND status = 'COMPLETED'
            AND regexp_full_match(call_duration, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(split_part(call_duration, ':', 1) AS BIGINT) * 3600
            + CAST(split_part(call_duration, ':', 2) AS BIGINT) * 60 + CAST(split_part(call_duration, ':', 3) AS BIGINT)
       WHEN service = 'KNOWLARITY' AND status = 'Connected' AND regexp_full_match(duration, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 3600
            + CAST(split_part(duration, ':', 2) AS BIGINT) * 60 + CAST(split_part(duration, ':', 3) AS BIGINT)
       WHEN service = 'SALES_TRAIL' AND status = 'ANSWERED' THEN TRY_CAST(duration AS BIGINT)
  END"""

CALL_SECONDS_SQL = f"""
SELECT DISTINCT id, lead_id, agent_id, service, status, direction, created_at, {_SECONDS} AS seconds
FROM call_log
"""


def _role_sql(role: str) -> str:
    return f"""
WITH c AS ({CALL_SECONDS_SQL})
SELECT c.lead_id, count(*) AS calls,
  count(*) FILTER (WHERE c.direction = 'OUTBOUND') AS outbound_dialled,
  count(*) FILTER (WHERE c.direction = 'OUTBOUND' AND c.seconds > 10) AS outbound_connected,
  count(*) FILTER (WHERE c.direction = 'INBOUND') AS inbound_calls,
  count(*) FILTER (WHERE c.direction = 'INBOUND' AND (c.status IN ('connected', 'answered', 'completed')
                   OR (c.service = 'CALL_LOGGER' AND c.seconds >= 10))) AS inbound_connected,
  CAST(floor(sum(c.seconds) / 60) AS BIGINT) AS total_minutes,
  CAST(floor(avg(c.seconds) FILTER (WHERE c.seconds > 10) / 60) AS BIGINT) AS avg_minutes
FROM c JOIN leads l ON l.id = c.lead_id AND l.{role} = c.agent_id
GROUP BY c.lead_id
"""


CALL_STATS_ASSOCIATE_SQL = _role_sql("associate_id")
CALL_STATS_COUNSELLOR_SQL = _role_sql("counsellor_id")

CALL_EVENT_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT id, lead_id, status, created_at FROM call_log)
SELECT lead_id, min(created_at) + INTERVAL 330 MINUTE AS first_call_at,
  max(created_at) + INTERVAL 330 MINUTE AS last_call_at, count(*) AS calls,
  count(*) FILTER (WHERE lower(status) IN ('completed', 'connected', 'answered')) AS answered_calls
FROM c GROUP BY lead_id
"""

CALL_HEAVY_HITTERS_SQL = """
SELECT lead_id, count(*) AS est_rows, count(*) / (SELECT count(*) FROM call_log) AS est_share
FROM call_log GROUP BY lead_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM call_log)
"""
