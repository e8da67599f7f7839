"""The counselling marts: one wide row per lead, one row per university application.

The lead mart starts from `leads` and left-joins inputs that are each reduced
to one row per lead first (milestones, cycles, call statistics, final status,
latest form, first-stage dates, tags), so its grain is exactly one row per
lead. All of those inputs are grouped by lead id, so Spark joins them without
shuffling the lead side again: every aggregate comes out hash-partitioned
on the same key. The status audit is ordered and stored once per refresh and
summarised in one aggregation.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import labels as L
from leadflow.functions.timeutil import date_lit, full_name, local_time
from leadflow.operators import calls as C
from leadflow.operators import history as H
from leadflow.operators.lookups import branch_names
from leadflow.plans import applications as AP
from leadflow.plans.funnel import FINAL_STATUS_SUMMARY_SQL
from leadflow.plans.lead_labels import (EXCLUDED_ASSOCIATE_ID, INCLUSION_FLAG_SQL, OUTSOURCED_ASSOCIATE_ID,
                                          tag_flags_of)
from leadflow.plans.lead_state import status_audit
from leadflow.plans.notes import last_two_notes_of
from leadflow.sources.sinks import publish_version, read_current
from leadflow.sources.tables import Tables

DEFAULT_AS_OF = "2026-01-01"
CALL_STAT_COLUMNS = ["calls", "outbound_dialled", "outbound_connected", "inbound_calls", "inbound_connected",
                     "total_minutes", "avg_minutes"]


def _prefixed(df: DataFrame, prefix: str, key: str = "lead_id") -> DataFrame:
    return df.select(key, *[F.col(c).alias(prefix + c) for c in df.columns if c != key])


def _lead_base(t: Tables) -> DataFrame:
    """Leads with their tag flags, audit summary, stage dates, staff and branch names, one row per lead."""
    history = H.lead_history(status_audit(t), any_time={"_aip_at": AP.AIP_HISTORY_STATUSES,
                                                        "_offer_at": AP.OFFER_HISTORY_STATUSES})
    applied = t.applications.where(F.col("status") != "NOT_APPLIED").groupBy("student_id").agg(
        F.lit(True).alias("_applied"), F.max(F.coalesce(F.col("offer_letter") != "", F.lit(False))).alias("_has_letter"))
    staff = t.staff.select(F.col("id").alias("_sid"), full_name("first_name", "last_name").alias("_sname"),
                           F.col("branch_id").alias("_sbranch"))
    # students first: the columns of all other joins are then dealt by lead once, and stay there
    x = (t.leads.withColumnRenamed("id", "lead_id").join(applied, "student_id", "left")
         .join(tag_flags_of(t.lead_tags), "lead_id", "left").join(history, "lead_id", "left"))
    for role, fk in (("associate", "associate_id"), ("counsellor", "counsellor_id"),
                     ("admission_agent", "admission_agent_id")):
        s = staff.select(F.col("_sid").alias(f"_{role}_id"), F.col("_sname").alias(f"{role}_name"),
                         F.col("_sbranch").alias(f"_{role}_branch"))
        x = x.join(s, x[fk] == s[f"_{role}_id"], "left").drop(f"_{role}_id")
    branches = branch_names(t.branches)
    x = x.join(branches, x["branch_id"] == F.col("_branch_id"), "left").drop("_branch_id")
    cb = branches.select(F.col("_branch_id").alias("_counsellor_branch"),
                         F.col("branch_name").alias("counsellor_branch"))
    return x.join(cb, "_counsellor_branch", "left")


def _derived() -> dict[str, Column]:
    """Columns that both marts derive from `_lead_base`."""
    agent = F.col("admission_agent_id").isNotNull()
    return {
        "dest_country": L.dest_country("country"),
        "hybrid_intake": L.hybrid_intake("intake"),
        "lead_category": L.lead_category("utm_source", "utm_medium", "coalesce(is_bd, 0) = 1"),
        "qualified_at": F.when(F.coalesce(F.col("dis_ql"), F.lit(0)) != 1, F.col("qualified_at")),
        "aip_date": F.when(agent & F.col("status").isin(AP.AIP_LEAD_STATUSES) & F.col("_applied"),
                           F.to_date("_aip_at")),
        "offer_date": F.when(agent & F.col("status").isin(AP.OFFER_LEAD_STATUSES) & F.col("_has_letter"),
                             F.to_date("_offer_at")),
    }


def _progress(as_of) -> dict[str, Column]:
    """Columns that say how far a lead of `_lead_base` has come by `as_of`."""
    derived = _derived()
    branch = F.coalesce("counsellor_branch", "branch_name")
    return {
        "to_be_considered": L.inclusion_flag("associate_id", "country", "lost_reason", EXCLUDED_ASSOCIATE_ID),
        "ageing_from_cur_status_days": F.date_diff(date_lit(as_of), F.to_date("cur_status_at")),
        "hybrid_branch": branch,
        "is_aip": F.when(derived["aip_date"].isNotNull(), 1).otherwise(0),
        "fin_aip_dat": derived["aip_date"],
        "is_offer": F.when(derived["offer_date"].isNotNull(), 1).otherwise(0),
        "fin_offer_dat": derived["offer_date"],
    }


def lead_progress_columns(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per lead: whether reports count it, days in its status, its branch, and admission and offer flags with dates."""
    return _lead_base(Tables(spark, base_dir)).select(
        "lead_id", *[column.alias(name) for name, column in _progress(as_of).items()])


def lead_mart_of(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    calls = C.agent_call_stats(C.distinct_calls(t.call_log))
    assoc = _prefixed(C.role_call_stats(calls, t.leads, "associate_id"), "lqt_")
    cns = _prefixed(C.role_call_stats(calls, t.leads, "counsellor_id"), "cnslr_")
    form = _prefixed(AP.latest_conversion_form_of(t.conversion_forms, t.applications), "form_")
    x = _lead_base(t)
    for df in (assoc, cns, form):
        x = x.join(df, "lead_id", "left")
    derived = {name: column.alias(name) for name, column in _derived().items()}
    return x.select(
        "lead_id", "student_id", "name", "email", "phone", local_time("created_at").alias("created_at"),
        "client_country", "country", derived["dest_country"],
        "level_of_study", L.level_of_study_class("level_of_study").alias("clean_level_of_study"),
        "intake", derived["hybrid_intake"], L.short_intake("intake").alias("short_intake"),
        L.intake_text("intake").alias("intake_text"),
        "utm_source", "utm_medium", "utm_campaign", L.utm_label("utm_source", "utm_medium").alias("utm"),
        L.lead_source("utm_source").alias("lead_source"),
        derived["lead_category"],
        L.paid_medium("utm_medium").alias("medium"),
        "has_passport", "passport_status", L.passport_label("has_passport", "passport_status").alias("passport_new"),
        "nationality", L.nationality_class("nationality").alias("clean_nationality"),
        L.walk_in("walkin_at").alias("walk_in"), local_time("walkin_at").alias("first_walkin_at"),
        "qualification_score", L.score_bucket("qualification_score").alias("score_bucket"),
        "status", "is_repeated", "lost_reason",
        "branch_id", "branch_name",
        "associate_id", "associate_name",
        L.assignee_class("associate_id", OUTSOURCED_ASSOCIATE_ID).alias("lead_assigned"),
        "counsellor_id", "counsellor_name", "counsellor_branch",
        "admission_agent_id", "admission_agent_name",
        local_time("admission_agent_assigned_at").alias("admission_agent_assigned_at"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("otp_verified", "is_bd", "dashboard_qualified",
                                                             "sd_dq", "dis_ql")],
        *[F.col(c) for c in H.STATUS_MILESTONES if c != "qualified_at"],
        derived["qualified_at"],
        *[F.col(f"{p}_{n[:-3]}_at") for n in H.CYCLE_MILESTONES for p in ("first", "last")],
        "cur_status", "cur_status_at", "status_before_lost", "status_before_lost_at",
        "last_change_at", "last_change_status",
        F.when(F.to_date(local_time("created_at")) == F.to_date("lost_at"), 1).alias("lost_same_day"),
        F.when(F.date_add(F.to_date(local_time("created_at")), 7).cast("timestamp_ntz") >= F.col("lost_at"), 1)
        .alias("lost_within_7"),
        *[F.col("lqt_" + c) for c in CALL_STAT_COLUMNS], *[F.col("cnslr_" + c) for c in CALL_STAT_COLUMNS],
        F.col("form_conversion_id").alias("conversion_id"), F.col("form_forms_filled").alias("forms_filled"),
        F.col("form_is_cancel").alias("form_is_cancel"), F.col("form_first_form_at").alias("first_form_at"),
        F.col("form_fy_tuition_fee").alias("fy_tuition_fee"), F.col("form_currency_code").alias("currency_code"),
        F.col("form_application_id").alias("conversion_application_id"),
        derived["aip_date"], derived["offer_date"],
        *[column.alias(name) for name, column in _progress(as_of).items()], local_time("updated_at").alias("updated_at"))


def lead_mart(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The wide per-lead counselling mart, one row per lead."""
    return lead_mart_of(Tables(spark, base_dir), as_of)


LEAD_MART_FOR_APPLICATIONS = ["lead_id", "cur_status", "dest_country", "hybrid_intake", "lead_category",
                              "associate_name", "counsellor_name", "branch_name", "qualified_at", "processing_at",
                              "important_at", "aip_date", "offer_date"]


def lead_columns_for_applications(t: Tables) -> DataFrame:
    """The lead mart's columns that the application mart repeats, without the calls and forms it does not need."""
    derived = _derived()
    return _lead_base(t).select(*[derived[c].alias(c) if c in derived else c for c in LEAD_MART_FOR_APPLICATIONS])


def application_mart_of(t: Tables, lead_mart: DataFrame) -> DataFrame:
    """One row per (application, conversion form of it), or one row when it has no form."""
    apps = t.applications
    chosen = AP.chosen_lead_of(apps, t.leads, status_audit(t))
    dates = AP.application_status_dates_of(t.application_history)
    pft = AP.application_pft_times_of(t.application_history)
    tat = AP.application_tat_of(apps, dates).drop("created_date")
    notes = last_two_notes_of(t.notes)
    forms = t.conversion_forms.select(
        F.col("application_id"), F.col("id").alias("conversion_id"),
        F.col("counsellor_id").alias("form_counsellor_id"), local_time("created_at").alias("form_created_at"),
        F.col("is_cancel").alias("form_is_cancel"), "fy_tuition_fee", "scholarship_amount",
        (F.col("fy_tuition_fee") - F.col("scholarship_amount")).alias("net_tuition_fee"),
        "currency_code", "deposit_amount", "deposit_date")
    staff = t.staff.select(F.col("id").alias("_sid"), full_name("first_name", "last_name").alias("form_counsellor"))
    mart = lead_mart.select(*LEAD_MART_FOR_APPLICATIONS)
    x = (apps.withColumnRenamed("id", "application_id")
         .join(chosen.drop("student_id"), "application_id")
         .join(dates, "application_id", "left").join(pft, "application_id", "left")
         .join(tat, "application_id", "left")
         .join(forms, "application_id", "left")
         .join(mart, "lead_id", "left")
         .join(notes, "lead_id", "left"))
    x = x.join(staff, x["form_counsellor_id"] == staff["_sid"], "left").drop("_sid")
    term = F.concat(L.intake_term("intake"), F.lit(" "), F.date_format("intake", "yyyy"))
    return x.select(
        "application_id", "student_id", "lead_id", F.col("status").alias("application_status"),
        F.lower(F.trim("pft_status")).alias("pft_status"), local_time("created_at").alias("application_created_at"),
        "intake", term.alias("application_intake"), "program_id", "campus_id", "country_of_study_id",
        "application_partner_id", F.col("is_cancel").alias("application_is_cancel"), "offer_letter",
        F.when(F.col("offer_letter").isNotNull() & (F.col("offer_letter") != ""), 1).otherwise(0)
        .alias("has_offer_letter"),
        *AP.APPLICATION_STATUS_DATES, *AP.PFT_STATUS_DATES, "pending_at", "approved_at",
        "tat_created_to_agent_or_submit", "tat_submit_to_decision",
        "conversion_id", "form_counsellor_id", "form_counsellor", "form_created_at", "form_is_cancel",
        "fy_tuition_fee", "scholarship_amount", "net_tuition_fee", "currency_code", "deposit_amount", "deposit_date",
        *[c for c in LEAD_MART_FOR_APPLICATIONS if c != "lead_id"],
        "last_note", "last_note_at", "before_last_note", "before_last_note_at")


def application_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per university application (per conversion form of it), joined to its chosen lead."""
    t = Tables(spark, base_dir)
    return application_mart_of(t, lead_columns_for_applications(t))


def refresh_counselling_marts(spark: SparkSession, base_dir: str, out_root: str) -> dict[str, str]:
    """Rebuild the lead mart, then the application mart from the written lead mart.

    Each mart is published as a new committed version, so readers keep the
    previous complete one until the new one is whole. A run that stops is
    simply rerun from the start. Returns the version paths.
    """
    t = Tables(spark, base_dir)
    root = out_root.rstrip("/")
    lead_path = publish_version(lead_mart_of(t), f"{root}/lead_mart")
    written = spark.read.parquet(lead_path)
    app_path = publish_version(application_mart_of(t, written), f"{root}/application_mart")
    return {"lead_mart": lead_path, "application_mart": app_path}


def mart_row_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """table_name, rows of the current version of each mart."""
    root = out_root.rstrip("/")
    parts = [read_current(spark, f"{root}/{name}").agg(F.count("*").alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in ("lead_mart", "application_mart")]
    return parts[0].unionByName(parts[1])


def run_with_retry(job, retries: int = 1, delay_seconds: float = 300.0):
    """Run `job()`; on failure wait and rerun it from the start, up to `retries` times."""
    for attempt in range(retries + 1):
        try:
            return job()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay_seconds)


def counselling_mart_refresh(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Scheduled refresh of both counselling marts; returns their row counts."""
    from leadflow.session import work_dir
    root = out_root or work_dir(spark, "counselling-marts")
    run_with_retry(lambda: refresh_counselling_marts(spark, base_dir, root))
    return mart_row_counts(spark, root)


# Reference SQL (DuckDB) for the refresh's row counts.
COUNSELLING_MART_REFRESH_SQL = """
WITH cand AS (SELECT student_id FROM leads WHERE is_repeated = 0 GROUP BY student_id),
apps AS (SELECT a.id FROM applications a WHERE a.student_id IN (SELECT student_id FROM cand)),
f AS (SELECT application_id, count(*) AS n FROM conversion_forms GROUP BY application_id)
SELECT 'lead_mart' AS table_name, (SELECT count(*) FROM leads) AS rows
UNION ALL
SELECT 'application_mart', (SELECT sum(greatest(1, coalesce(f.n, 0))) FROM apps LEFT JOIN f ON f.application_id = apps.id)
"""

LEAD_PROGRESS_COLUMNS_SQL = f"""
WITH s AS ({FINAL_STATUS_SUMMARY_SQL}), a AS ({AP.FIRST_AIP_DATE_SQL}), o AS ({AP.FIRST_OFFER_DATE_SQL}),
i AS ({INCLUSION_FLAG_SQL})
SELECT l.id AS lead_id, i.to_be_considered,
  date_diff('day', CAST(s.cur_status_at AS DATE), DATE '{DEFAULT_AS_OF}') AS ageing_from_cur_status_days,
  coalesce(cb.name, lb.name) AS hybrid_branch,
  CAST(a.aip_date IS NOT NULL AS INT) AS is_aip, a.aip_date AS fin_aip_dat,
  CAST(o.offer_date IS NOT NULL AS INT) AS is_offer, o.offer_date AS fin_offer_dat
FROM leads l LEFT JOIN i ON i.lead_id = l.id LEFT JOIN s ON s.lead_id = l.id
LEFT JOIN a ON a.lead_id = l.id LEFT JOIN o ON o.lead_id = l.id
LEFT JOIN staff c ON c.id = l.counsellor_id LEFT JOIN branches cb ON cb.id = c.branch_id
LEFT JOIN branches lb ON lb.id = l.branch_id
"""
