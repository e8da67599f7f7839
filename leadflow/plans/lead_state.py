"""Per-lead state shared by the reports: current status, qualification, disqualification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators import history as H
from leadflow.plans.lead_labels import TAG_DISQUALIFIED
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import Tables


def disqualified_leads(lead_tags: DataFrame) -> DataFrame:
    """Distinct leads carrying the general disqualification tag."""
    return lead_tags.where(F.col("tag_id") == TAG_DISQUALIFIED).select("lead_id").distinct()


def status_audit(t: Tables) -> DataFrame:
    """The status audit without copies, with each row's previous status: read, ordered and stored once per table set."""
    def build() -> DataFrame:
        ensure_checkpoint_dir(t.spark)
        return H.with_previous_status(t.status_history, "is_repeated").checkpoint()
    return t.memo("status_audit", build)


QUALIFIED = {"qualified_at": H.STATUS_MILESTONES["qualified_at"]}


def lead_state(t: Tables) -> DataFrame:
    """Per lead: current status and its time, and first qualification (NULL when disqualified).

    Columns: lead_id, cur_status, cur_status_at, qualified_at.
    """
    disqualified = disqualified_leads(t.lead_tags).withColumn("_dq", F.lit(True))
    return H.status_and_milestones(t.status_history, QUALIFIED).join(disqualified, "lead_id", "left").select(
        "lead_id", "cur_status", "cur_status_at", F.when(F.col("_dq").isNull(), F.col("qualified_at")).alias("qualified_at"))


def last_qualifications(t: Tables) -> DataFrame:
    """(lead_id, last_qualified_at): qualification in the lead's last sales cycle.

    Cycles need the audit in order, so this is computed and stored once per table set, for all reports that share it.
    """
    def build() -> DataFrame:
        ensure_checkpoint_dir(t.spark)
        bounds = H.cycle_bounds(H.status_transitions(t.status_history))
        return H.cycle_milestones(t.status_history, bounds, QUALIFIED).select("lead_id", "last_qualified_at").checkpoint()
    return t.memo("last_qualifications", build)


def lead_state_sql() -> str:
    """Reference SQL (DuckDB) of `lead_state`, for tests of the reports built on it."""
    from leadflow.plans import funnel
    return f"""
SELECT fs.lead_id, fs.cur_status, fs.cur_status_at,
  CASE WHEN fs.lead_id IN (SELECT lead_id FROM lead_tags WHERE tag_id = 311) THEN NULL ELSE ms.qualified_at END
    AS qualified_at,
  cm.last_qualified_at
FROM ({funnel.FINAL_STATUS_SUMMARY_SQL}) fs
LEFT JOIN ({funnel.STATUS_MILESTONES_SQL}) ms ON ms.lead_id = fs.lead_id
LEFT JOIN ({funnel.CYCLE_MILESTONES_SQL}) cm ON cm.lead_id = fs.lead_id
"""
