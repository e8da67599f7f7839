"""Cross-sales visibility: what became of the leads that counselling handed over to education loans.

A loan lead counts as cross-sold if the counselling desk is its source. Its own
counselling lead is the person's latest one from before the loan lead was
created, found by phone or e-mail; a later counselling lead never takes its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import labels as L
from leadflow.functions.timeutil import local_time, ts_lit
from leadflow.operators import history as H
from leadflow.operators.lookups import role_lookup, staff_names
from leadflow.plans.cross_units import earlier_leads, unit_leads_of
from leadflow.plans.loans import LOAN_MILESTONES, LOAN_STAGES, first_logins
from leadflow.plans.notes import note_digest_of
from leadflow.sources.tables import Tables

CROSS_SALES_SINCE = "2023-01-01 00:00:00"
#: UTM source of loan leads that counselling handed over.
COUNSELLING_DESK = "counselling-desk"
STAGES = [*LOAN_MILESTONES, "logged_in_at", *LOAN_STAGES, "lost_at"]


def cross_sales_visibility_of(t: Tables, since: str = CROSS_SALES_SINCE) -> DataFrame:
    handed_over = F.lower(F.trim("utm_source")) == COUNSELLING_DESK
    loans = t.loan_leads.where(handed_over).select(
        F.col("id").alias("lead_id"), "name", local_time("created_at").alias("created_at"), "status", "lost_reason",
        "loan_amount", "agent_id").where(F.col("created_at") >= ts_lit(since))
    stages = H.status_milestones(t.loan_status_history, {**LOAN_MILESTONES, **LOAN_STAGES, "lost_at": ["LOST"]})
    logins = first_logins(t.loan_applications).select("lead_id", local_time("logged_in_at").alias("logged_in_at"))

    links = earlier_leads(unit_leads_of(t).where("unit IN ('counselling', 'loan')")).where("unit = 'loan'").select(
        "lead_id", F.col("counselling.lead_id").alias("source_lead_id"))
    source = (t.leads.select(
        F.col("id").alias("source_lead_id"), "student_id", local_time("created_at").alias("source_created_at"),
        F.col("status").alias("source_status"), L.dest_country("country").alias("source_dest_country"),
        L.hybrid_intake("intake").alias("source_intake"), "branch_id", "counsellor_id")
        .join(t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("source_branch")), "branch_id", "left"))
    digest = note_digest_of(t.notes).select(F.col("lead_id").alias("source_lead_id"), F.col("digest").alias("notes_digest"))
    x = (loans.join(stages, "lead_id", "left").join(logins, "lead_id", "left").join(links, "lead_id", "left")
         .join(source, "source_lead_id", "left").join(digest, "source_lead_id", "left"))
    x = role_lookup(x, staff_names(t.staff), "staff_id", {"loan": "agent_id", "source": "counsellor_id"}, ["staff_name"])
    return x.select(
        "lead_id", "name", "created_at", "status", "lost_reason", "loan_amount",
        F.col("loan_staff_name").alias("loan_agent"), *STAGES, "source_lead_id", "student_id", "source_created_at",
        "source_status", "source_dest_country", "source_intake", "source_branch",
        F.col("source_staff_name").alias("source_counsellor"), "notes_digest")


def cross_sales_visibility(spark: SparkSession, base_dir: str, since: str = CROSS_SALES_SINCE) -> DataFrame:
    """Per loan lead that came from counselling: its stage times, the counselling lead behind it and its latest notes.

    One row per such lead; without a counselling lead of that person before it, the source columns are NULL.
    """
    return cross_sales_visibility_of(Tables(spark, base_dir), since)
