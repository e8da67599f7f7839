"""Queries over university applications, their audit and conversion forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.timeutil import day_diff, local_date, local_time
from leadflow.operators import history as H
from leadflow.sources.tables import read_table

# Application audit milestones: output column -> application status.
APPLICATION_STATUS_DATES = {
    "applied_date": "APPLIED",
    "not_applied_date": "NOT_APPLIED",
    "document_pending_date": "DOCUMENT_PENDING",
    "intake_not_open_date": "INTAKE_NOT_OPEN",
    "offer_sent_date": "OFFER_SENT_TO_STUDENT",
    "student_declined_date": "STUDENT_DECLINED",
    "student_accepted_date": "STUDENT_ACCEPTED",
    "rejected_by_agent_date": "REJECTED_BY_AGENT",
    "rejected_by_university_date": "REJECTED_BY_UNIVERSITY",
    "submit_to_university_date": "SUBMIT_TO_UNIVERSITY",
    "offer_received_date": "OFFER_RECEIVED",
}
# Fee-payment milestones: output column -> pft_status (exact).
PFT_STATUS_DATES = {
    "application_received_date": "PENDING",
    "pft_received_date": "APPROVED",
}

# Lead statuses that count for the first admission-in-process date.
AIP_LEAD_STATUSES = ["ADMISSION IN PROCESS", "OFFER", "DEPOSIT", "CAS", "VISA APPLICATION IN PROCESS",
                     "VISA APPLIED", "VISA RECEIVED", "LOST", "ENROLLED", "OPPORTUNITY", "PROCESSING",
                     "IMPORTANT", "COUNSELLOR CONTACTED", "QUALIFIED", "CONTACTED"]
AIP_HISTORY_STATUSES = ["ADMISSION IN PROCESS", "OFFER", "DEPOSIT"]
# Lead statuses that count for the first offer date.
OFFER_LEAD_STATUSES = ["OFFER", "DEPOSIT", "CAS", "VISA APPLICATION IN PROCESS", "VISA APPLIED",
                       "VISA RECEIVED", "LOST", "ENROLLED"]
OFFER_HISTORY_STATUSES = ["OFFER", "DEPOSIT"]


def application_status_dates_of(app_history: DataFrame) -> DataFrame:
    d = local_date("history_date")
    aggs = [F.min(F.when(F.col("status") == v, d)).alias(k) for k, v in APPLICATION_STATUS_DATES.items()]
    aggs += [F.min(F.when(F.col("pft_status") == v, d)).alias(k) for k, v in PFT_STATUS_DATES.items()]
    return app_history.groupBy("application_id").agg(*aggs)


def application_status_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application, first local date of each status and fee-payment status."""
    return application_status_dates_of(read_table(spark, base_dir, "application_history"))


def application_pft_times_of(app_history: DataFrame) -> DataFrame:
    pft = F.lower(F.trim("pft_status"))
    t = local_time("history_date")
    return app_history.groupBy("application_id").agg(
        F.min(F.when(pft == "pending", t)).alias("pending_at"),
        F.min(F.when(pft == "approved", t)).alias("approved_at"))


def application_pft_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application, first local time its fee status read pending / approved (any case)."""
    return application_pft_times_of(read_table(spark, base_dir, "application_history"))


def application_tat_of(applications: DataFrame, status_dates: DataFrame) -> DataFrame:
    x = applications.select(F.col("id").alias("application_id"), "created_at") \
        .join(status_dates, "application_id", "left")
    created = local_date("created_at")
    agent = (F.when(F.col("rejected_by_agent_date").isNotNull(), day_diff(created, "rejected_by_agent_date"))
             .when(F.col("submit_to_university_date").isNotNull(), day_diff(created, "submit_to_university_date")))
    decision = (F.when(F.col("rejected_by_university_date").isNotNull(),
                       day_diff("submit_to_university_date", "rejected_by_university_date"))
                .when(F.col("offer_received_date").isNotNull(),
                      day_diff("submit_to_university_date", "offer_received_date")))
    return x.select("application_id", created.alias("created_date"),
                    agent.cast("int").alias("tat_created_to_agent_or_submit"),
                    decision.cast("int").alias("tat_submit_to_decision"))


def application_tat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application, turnaround days to agent decision / submission and to university decision."""
    return application_tat_of(read_table(spark, base_dir, "applications"),
                              application_status_dates(spark, base_dir))


def chosen_lead_of(applications: DataFrame, leads: DataFrame, history: DataFrame) -> DataFrame:
    important = H.status_milestones(history, {"important_at": H.STATUS_MILESTONES["important_at"]})
    cand = (leads.where(F.col("is_repeated") == 0).select(F.col("id").alias("lead_id"), "student_id")
            .join(important, "lead_id", "left"))
    per_student = cand.groupBy("student_id").agg(
        F.coalesce(F.max(F.when(F.col("important_at").isNotNull(), F.col("lead_id"))),
                   F.max("lead_id")).alias("lead_id"))
    return (applications.select(F.col("id").alias("application_id"), "student_id")
            .join(per_student, "student_id")
            .select("application_id", "student_id", "lead_id"))


def chosen_lead_per_student(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application, the lead of its student the application mart attaches."""
    return chosen_lead_of(read_table(spark, base_dir, "applications"), read_table(spark, base_dir, "leads"),
                          read_table(spark, base_dir, "status_history"))


def latest_conversion_form_of(forms: DataFrame, applications: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("id", "is_cancel", "counsellor_id", "fy_tuition_fee", "currency_code",
                               "application_id"), "id")
    per_lead = forms.groupBy("lead_id").agg(
        latest.alias("_f"), F.count("id").alias("forms_filled"),
        local_time(F.min("created_at")).alias("first_form_at"))
    apps = applications.select(F.col("id").alias("_app_id"), F.col("is_cancel").alias("_app_cancel"))
    x = per_lead.join(apps, per_lead["_f.application_id"] == apps["_app_id"], "left")
    cancelled = (F.col("_f.is_cancel") == 1) | F.coalesce(F.col("_app_cancel") == 1, F.lit(False))
    return x.select(
        "lead_id", F.col("_f.id").alias("conversion_id"), "forms_filled",
        F.when(cancelled, 1).otherwise(0).alias("is_cancel"), "first_form_at",
        F.col("_f.counsellor_id").alias("counsellor_id"), F.col("_f.fy_tuition_fee").alias("fy_tuition_fee"),
        F.col("_f.currency_code").alias("currency_code"), F.col("_f.application_id").alias("application_id"))


def latest_conversion_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, its latest conversion form, form count, cancellation state and first form time."""
    return latest_conversion_form_of(read_table(spark, base_dir, "conversion_forms"),
                                     read_table(spark, base_dir, "applications"))


def first_stage_date(leads: DataFrame, history: DataFrame, applications: DataFrame,
                     lead_statuses: list[str], history_statuses: list[str], out_col: str,
                     need_offer_letter: bool) -> DataFrame:
    """First local date a qualifying lead reached a stage, if its student has a real application."""
    qualifying = leads.where(F.col("admission_agent_id").isNotNull() & F.col("status").isin(*lead_statuses)) \
        .select(F.col("id").alias("lead_id"), "student_id")
    first = (history.where(F.col("status").isin(*history_statuses))
             .groupBy("lead_id").agg(F.to_date(local_time(F.min("history_date"))).alias(out_col)))
    apps = applications.where(F.col("status") != "NOT_APPLIED")
    if need_offer_letter:
        apps = apps.where(F.col("offer_letter").isNotNull() & (F.col("offer_letter") != ""))
    students = apps.select("student_id")
    return (qualifying.join(first, "lead_id")
            .join(students, "student_id", "left_semi")
            .select("lead_id", out_col))


def first_aip_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead with an admission agent, first local date of admission-in-process or later."""
    return first_stage_date(read_table(spark, base_dir, "leads"), read_table(spark, base_dir, "status_history"),
                            read_table(spark, base_dir, "applications"), AIP_LEAD_STATUSES,
                            AIP_HISTORY_STATUSES, "aip_date", need_offer_letter=False)


def first_offer_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead with an admission agent, first local date of OFFER or DEPOSIT, if an offer letter exists."""
    return first_stage_date(read_table(spark, base_dir, "leads"), read_table(spark, base_dir, "status_history"),
                            read_table(spark, base_dir, "applications"), OFFER_LEAD_STATUSES,
                            OFFER_HISTORY_STATUSES, "offer_date", need_offer_letter=True)


# Reference SQL (DuckDB).
def _date_cols() -> str:
    cols = [f"min(CAST(history_date + INTERVAL 330 MINUTE AS DATE)) FILTER (WHERE status = '{v}') AS {k}"
            for k, v in APPLICATION_STATUS_DATES.items()]
    cols += [f"min(CAST(history_date + INTERVAL 330 MINUTE AS DATE)) FILTER (WHERE pft_status = '{v}') AS {k}"
             for k, v in PFT_STATUS_DATES.items()]
    return ",\n  ".join(cols)


APPLICATION_STATUS_DATES_SQL = f"""
SELECT application_id,
  {_date_cols()}
FROM application_history GROUP BY application_id
"""

APPLICATION_PFT_TIMES_SQL = """
SELECT application_id,
  min(history_date + INTERVAL 330 MINUTE) FILTER (WHERE lower(trim(pft_status, ' ')) = 'pending') AS pending_at,
  min(history_date + INTERVAL 330 MINUTE) FILTER (WHERE lower(trim(pft_status, ' ')) = 'approved') AS approved_at
FROM application_history GROUP BY application_id
"""

APPLICATION_TAT_SQL = f"""
WITH d AS ({APPLICATION_STATUS_DATES_SQL})
SELECT a.id AS application_id, CAST(a.created_at + INTERVAL 330 MINUTE AS DATE) AS created_date,
  CAST(CASE WHEN d.rejected_by_agent_date IS NOT NULL
            THEN d.rejected_by_agent_date - CAST(a.created_at + INTERVAL 330 MINUTE AS DATE)
            WHEN d.submit_to_university_date IS NOT NULL
            THEN d.submit_to_university_date - CAST(a.created_at + INTERVAL 330 MINUTE AS DATE) END AS INT)
    AS tat_created_to_agent_or_submit,
  CAST(CASE WHEN d.rejected_by_university_date IS NOT NULL
            THEN d.rejected_by_university_date - d.submit_to_university_date
            WHEN d.offer_received_date IS NOT NULL THEN d.offer_received_date - d.submit_to_university_date END AS INT)
    AS tat_submit_to_decision
FROM applications a LEFT JOIN d ON d.application_id = a.id
"""

CHOSEN_LEAD_PER_STUDENT_SQL = """
SELECT a.id AS application_id, a.student_id,
  coalesce(
    (SELECT max(l.id) FROM leads l WHERE l.student_id = a.student_id AND l.is_repeated = 0
       AND EXISTS (SELECT 1 FROM status_history h WHERE h.lead_id = l.id AND h.is_repeated = 0
                   AND h.status = 'IMPORTANT')),
    (SELECT max(l.id) FROM leads l WHERE l.student_id = a.student_id AND l.is_repeated = 0)) AS lead_id
FROM applications a
WHERE EXISTS (SELECT 1 FROM leads l WHERE l.student_id = a.student_id AND l.is_repeated = 0)
"""

LATEST_CONVERSION_FORM_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY id DESC) AS rn,
                  count(*) OVER (PARTITION BY lead_id) AS forms_filled,
                  min(created_at) OVER (PARTITION BY lead_id) + INTERVAL 330 MINUTE AS first_form_at
           FROM conversion_forms)
SELECT r.lead_id, r.id AS conversion_id, r.forms_filled,
  CASE WHEN r.is_cancel = 1 OR a.is_cancel = 1 THEN 1 ELSE 0 END AS is_cancel,
  r.first_form_at, r.counsellor_id, r.fy_tuition_fee, r.currency_code, r.application_id
FROM r LEFT JOIN applications a ON a.id = r.application_id
WHERE r.rn = 1
"""

FIRST_AIP_DATE_SQL = """
SELECT h.lead_id, CAST(min(h.history_date + INTERVAL 330 MINUTE) AS DATE) AS aip_date
FROM status_history h JOIN leads l ON l.id = h.lead_id
WHERE l.admission_agent_id IS NOT NULL
  AND h.status IN ('ADMISSION IN PROCESS', 'OFFER', 'DEPOSIT')
  AND l.status IN ('ADMISSION IN PROCESS', 'OFFER', 'DEPOSIT', 'CAS', 'VISA APPLICATION IN PROCESS', 'VISA APPLIED',
                   'VISA RECEIVED', 'LOST', 'ENROLLED', 'OPPORTUNITY', 'PROCESSING', 'IMPORTANT',
                   'COUNSELLOR CONTACTED', 'QUALIFIED', 'CONTACTED')
  AND l.student_id IN (SELECT student_id FROM applications WHERE status <> 'NOT_APPLIED')
GROUP BY h.lead_id
"""

FIRST_OFFER_DATE_SQL = """
SELECT h.lead_id, CAST(min(h.history_date + INTERVAL 330 MINUTE) AS DATE) AS offer_date
FROM status_history h JOIN leads l ON l.id = h.lead_id
WHERE l.admission_agent_id IS NOT NULL
  AND h.status IN ('OFFER', 'DEPOSIT')
  AND l.status IN ('OFFER', 'DEPOSIT', 'CAS', 'VISA APPLICATION IN PROCESS', 'VISA APPLIED', 'VISA RECEIVED',
                   'LOST', 'ENROLLED')
  AND l.student_id IN (SELECT student_id FROM applications WHERE status <> 'NOT_APPLIED'
                       AND offer_letter <> '')
GROUP BY h.lead_id
"""
