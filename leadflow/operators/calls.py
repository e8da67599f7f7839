"""Interaction-log operators.

The log is the largest table and one auto-dialled test lead can hold a large
share of it. Every per-lead result here is an aggregation: copies of a call
are collapsed by id first (a shuffle on id, balanced), and per-lead
aggregates run with a map-side partial step, so a hot lead reaches the
shuffle as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.sqltext import in_list
from leadflow.functions.text import call_seconds, is_connected_call
from leadflow.functions.timeutil import local_date, local_time_sql, month_start

CALL_COLUMNS = ["id", "lead_id", "agent_id", "service", "status", "direction", "created_at"]
RAW_COLUMNS = ["id", "lead_id", "agent_id", "service", "status", "direction",
               "call_duration", "duration", "created_at"]
# Inbound calls count as connected with these statuses (exact, lower case).
INBOUND_CONNECTED_STATUSES = ["connected", "answered", "completed"]
ANSWERED_STATUSES = ["completed", "connected", "answered"]


def distinct_calls(call_log: DataFrame) -> DataFrame:
    """Distinct calls with their talk seconds (copies of a call are identical).

    A distinct over the projected columns is a hash aggregate with a
    map-side partial step, shuffled on all columns, so copies collapse
    before the shuffle and no id or lead concentrates in one task.
    """
    return call_log.select(*CALL_COLUMNS, call_seconds().alias("seconds")).distinct()


def agent_call_stats(calls: DataFrame) -> DataFrame:
    """Decomposable call counters per (lead, agent) of distinct calls."""
    inbound_ok = (f"direction = 'INBOUND' AND (status IN ({in_list(INBOUND_CONNECTED_STATUSES)}) "
                  f"OR (service = 'CALL_LOGGER' AND seconds >= 10))")
    return calls.groupBy("lead_id", "agent_id").agg(*[F.expr(e) for e in (
        "count(id) AS calls",
        "count_if(coalesce(direction = 'OUTBOUND', false)) AS outbound_dialled",
        "count_if(coalesce(direction = 'OUTBOUND' AND seconds > 10, false)) AS outbound_connected",
        "count_if(coalesce(direction = 'INBOUND', false)) AS inbound_calls",
        f"count_if(coalesce({inbound_ok}, false)) AS inbound_connected",
        "sum(seconds) AS _sum_s",
        "sum(CASE WHEN seconds > 10 THEN seconds END) AS _sum_long",
        "count(CASE WHEN seconds > 10 THEN seconds END) AS _n_long")])


def role_call_stats(stats: DataFrame, leads: DataFrame, role_col: str) -> DataFrame:
    """Call statistics of each lead restricted to the agent in `role_col` of the lead."""
    owner = leads.select(F.col("id").alias("lead_id"), F.col(role_col).alias("agent_id")) \
        .where(F.col("agent_id").isNotNull())
    x = stats.join(owner, ["lead_id", "agent_id"])
    return x.selectExpr(
        "lead_id", "calls", "outbound_dialled", "outbound_connected", "inbound_calls", "inbound_connected",
        "_sum_s div 60 AS total_minutes",
        "CASE WHEN _n_long > 0 THEN _sum_long div (_n_long * 60) END AS avg_minutes")


def call_event_summary(calls: DataFrame) -> DataFrame:
    """Per lead: first/last local call time, calls, answered calls."""
    return calls.groupBy("lead_id").agg(*[F.expr(e) for e in (
        f"{local_time_sql('min(created_at)')} AS first_call_at",
        f"{local_time_sql('max(created_at)')} AS last_call_at",
        "count(id) AS calls",
        f"count_if(coalesce(lower(status) IN ({in_list(ANSWERED_STATUSES)}), false)) AS answered_calls")])


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def validate_calls(call_log: DataFrame) -> DataFrame:
    """Every input row with verdict 'clean' / 'quarantined' and a reason.

    The first copy of each id is the candidate; further copies are
    'duplicate'. Copies are identical, so they are counted rather than
    ranked: rows are grouped by (id, input partition) with a partial
    aggregate, one group per id holds the candidate, and each group is
    expanded back to its row count. A group never holds more rows than one
    input partition, however many copies an id has.
    """
    src = call_log.select(*RAW_COLUMNS).withColumn("_src", F.spark_partition_id())
    others = [c for c in RAW_COLUMNS if c != "id"]
    groups = src.groupBy("id", "_src").agg(*[F.first(c).alias(c) for c in others],
                                           F.count("*").alias("_n"))
    groups = groups.withColumn("_cand", F.min("_src").over(Window.partitionBy("id")) == F.col("_src"))
    rows = groups.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    secs = call_seconds()
    reason = (F.when(~(F.col("_cand") & (F.col("_k") == 1)), "duplicate")
              .when(is_connected_call() & secs.isNull(), "bad_duration")
              .when(_blank(F.col("status")), "missing_status")
              .when(_blank(F.col("direction")), "missing_direction"))
    return rows.select(*RAW_COLUMNS,
                       F.when(reason.isNull(), "clean").otherwise("quarantined").alias("verdict"),
                       reason.alias("reason"))


def approx_distinct_leads_called(call_log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per agent and local month: HLL estimate of distinct leads called, exact distinct calls.

    Copies of a call are removed first. Then the sketch (lg_k = 14: about
    0.8% standard error) merges across tasks, so the last shuffle carries one
    sketch per group and task; it counts small sets exactly.
    """
    x = call_log.where(F.col("agent_id").isNotNull()).select(
        "agent_id", "lead_id", "id", month_start(local_date("created_at")).alias("month")).distinct()
    return x.groupBy("agent_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("lead_id", lg_k)).cast("double").alias("leads_called"),
        F.count("id").alias("calls"))


def call_seconds_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per service and local month: exact call count, approximate p50/p90 of talk seconds."""
    x = calls.where(F.col("seconds").isNotNull()).select(
        "service", "seconds", month_start(local_date("created_at")).alias("month"))
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (x.groupBy("service", "month")
            .agg(F.count("*").alias("calls"), q.alias("_q"))
            .select("service", "month", "calls",
                    F.col("_q")[0].cast("bigint").alias("p50_seconds"),
                    F.col("_q")[1].cast("bigint").alias("p90_seconds")))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least `share` of all rows, with their row count and share.

    Counts are exact: a grouped count with map-side combine. The total is a
    scalar subquery, so nothing passes through the Spark driver.
    """
    total = df.select(F.count("*")).scalar()
    counts = df.groupBy(key).agg(F.count("*").alias("est_rows"))
    return (counts.where(F.col("est_rows") >= F.lit(share) * total)
            .select(key, "est_rows", (F.col("est_rows") / total).cast("double").alias("est_share")))
