"""Funnel queries over the lead status audit.

Each query reads `status_history` under a base folder. The audit is reduced
once to real changes (`status_transitions`), which then drive last change,
cycles and the status held before a loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import history as H
from leadflow.plans.sqlgen import first_time_columns
from leadflow.sources.tables import read_table


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "status_history")


def status_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, first local time each funnel status (or group) was reached."""
    return H.status_milestones(_history(spark, base_dir))


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit reduced to real status changes, with the status before each."""
    return H.status_transitions(_history(spark, base_dir))


def cycle_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, start times of the first, second and last sales cycle and their count."""
    return H.cycle_bounds(H.status_transitions(_history(spark, base_dir)))


def cycle_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, milestone times inside the first and the last sales cycle."""
    hist = _history(spark, base_dir)
    return H.cycle_milestones(hist, H.cycle_bounds(H.status_transitions(hist)))


def final_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, current status, last change time, and status held before a final LOST."""
    return H.final_status_summary(_history(spark, base_dir))


def last_status_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, local time and status of its most recent real change."""
    return H.last_status_change(H.status_transitions(_history(spark, base_dir)))


def status_before_lost_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """For leads now LOST, the status in effect just before the latest change."""
    hist = _history(spark, base_dir)
    return H.status_before_lost_distinct(hist, H.status_transitions(hist))


# Reference SQL (DuckDB dialect) over the tables registered as views.
LOCAL = "INTERVAL 330 MINUTE"

STATUS_MILESTONES_SQL = f"""
SELECT lead_id,
  {first_time_columns(H.STATUS_MILESTONES, f"history_date + {LOCAL}")}
FROM status_history
WHERE is_repeated = 0
GROUP BY lead_id
"""

STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT history_id, lead_id, history_date, status FROM status_history),
l AS (SELECT *, lag(status) OVER (PARTITION BY lead_id ORDER BY history_id) AS previous_status FROM d)
SELECT history_id, lead_id, history_date, status, previous_status
FROM l
WHERE previous_status IS NULL OR status <> previous_status
"""

CYCLE_BOUNDS_SQL = f"""
WITH t AS ({STATUS_TRANSITIONS_SQL}),
s AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY history_id) AS rn
      FROM t WHERE status = 'CREATED')
SELECT lead_id, count(*) AS cycles,
       max(CASE WHEN rn = 1 THEN history_date END) AS first_start,
       max(CASE WHEN rn = 2 THEN history_date END) AS second_start,
       max(history_date) AS last_start
FROM s GROUP BY lead_id
"""


def _cycle_columns() -> str:
    cols = []
    for name, vals in H.CYCLE_MILESTONES.items():
        base = name[:-3]
        v = ", ".join(f"'{x}'" for x in vals)
        cols.append(f"min(CASE WHEN h.status IN ({v}) AND h.history_date >= b.first_start "
                    f"AND h.history_date < b.second_start THEN h.history_date + {LOCAL} END) AS first_{base}_at")
        cols.append(f"min(CASE WHEN h.status IN ({v}) AND h.history_date >= b.last_start "
                    f"THEN h.history_date + {LOCAL} END) AS last_{base}_at")
    return ",\n  ".join(cols)


CYCLE_MILESTONES_SQL = f"""
WITH b AS ({CYCLE_BOUNDS_SQL})
SELECT h.lead_id,
  {_cycle_columns()}
FROM status_history h LEFT JOIN b ON b.lead_id = h.lead_id
GROUP BY h.lead_id
"""

FINAL_STATUS_SUMMARY_SQL = f"""
WITH c AS (
  SELECT lead_id, status AS cur_status FROM status_history
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY history_id DESC) = 1)
SELECT c.lead_id, c.cur_status,
       max(h.history_date) + {LOCAL} AS cur_status_at,
       CASE WHEN c.cur_status = 'LOST' THEN max(h.status) FILTER (WHERE h.status <> 'LOST') END
         AS status_before_lost,
       CASE WHEN c.cur_status = 'LOST' THEN max(h.history_date) FILTER (WHERE h.status <> 'LOST') + {LOCAL} END
         AS status_before_lost_at
FROM c JOIN status_history h ON h.lead_id = c.lead_id
GROUP BY c.lead_id, c.cur_status
"""

LAST_STATUS_CHANGE_SQL = f"""
WITH t AS ({STATUS_TRANSITIONS_SQL})
SELECT lead_id, history_date + {LOCAL} AS last_change_at, status AS last_change_status
FROM t
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY history_date DESC, history_id DESC) = 1
"""

STATUS_BEFORE_LOST_DISTINCT_SQL = f"""
WITH t AS ({STATUS_TRANSITIONS_SQL}),
lost AS (
  SELECT lead_id FROM status_history
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY history_id DESC) = 1 AND status = 'LOST'),
r AS (SELECT t.*, rank() OVER (PARTITION BY t.lead_id ORDER BY t.history_date DESC) AS rk
      FROM t JOIN lost USING (lead_id))
SELECT lost.lead_id, max(r.status) AS status_before_lost,
       max(r.history_date) + {LOCAL} AS status_before_lost_at
FROM lost LEFT JOIN r ON r.lead_id = lost.lead_id AND r.rk = 2
GROUP BY lost.lead_id
"""
