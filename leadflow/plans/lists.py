"""Operational lists: live-counselling list, lost-lead extract, partner dedupe, daily snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import labels as L
from leadflow.functions.text import email_key, phone_key
from leadflow.functions.timeutil import date_lit, full_name, local_date
from leadflow.operators import history as H
from leadflow.operators.lookups import branch_names, role_lookup
from leadflow.operators.matching import split_by_any_key
from leadflow.plans.lead_labels import TAG_DISQUALIFIED, TAG_LIVE_COUNSELLING
from leadflow.sources.sinks import publish_version, write_table
from leadflow.sources.tables import Tables

DEFAULT_AS_OF = "2026-01-01"
CRM_LINK_PREFIX = "https://crm.example/leads/"
# Intakes of the lost-lead extract, as MM-YYYY text; the last value is kept as
# configured even though it is not in that form and never matches.
LOST_EXTRACT_INTAKES = ["09-2025", "01-2026", "2026-09"]
# Lost reasons that make a lead unfit for re-marketing.
LOST_EXTRACT_EXCLUDED_REASONS = ["wrong number", "not an indian lead", "junk lead", "change of country",
                                 "looking for jobs", "secured job", "dropped plans"]


def _staff_names(t: Tables) -> DataFrame:
    return t.staff.select("id", full_name("first_name", "last_name").alias("name"))


def live_qualified_of(t: Tables) -> DataFrame:
    tagged = t.lead_tags.where(F.col("tag_id") == TAG_LIVE_COUNSELLING).select(F.col("lead_id").alias("id"))
    x = t.leads.where(F.col("is_repeated") == 0).join(tagged, "id")
    x = role_lookup(x, _staff_names(t), "id", {"lqt": "associate_id", "cns": "counsellor_id"}, ["name"])
    x = x.join(branch_names(t.branches), x["branch_id"] == F.col("_branch_id"), "left")
    return x.orderBy(F.col("created_at").desc()).select(
        "id", local_date("created_at").alias("created_date"),
        F.concat(F.lit(CRM_LINK_PREFIX), F.col("id").cast("string")).alias("crm_link"),
        F.col("name").alias("student_name"), "status",
        L.dest_country("country", L.LIVE_COUNTRY_GROUPS).alias("dest_country"),
        F.col("lqt_name").alias("lqt_agent"), F.col("cns_name").alias("counsellor"),
        L.utm_pair("utm_source", "utm_medium").alias("utm"), F.col("branch_name").alias("branch"),
        L.live_intake("intake").alias("intake"), "lost_reason", L.is_lost_flag("status").alias("is_lost"))


def live_qualified(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time leads with the live-counselling tag, newest first."""
    return live_qualified_of(Tables(spark, base_dir))


def publish_live_qualified(spark: SparkSession, base_dir: str, out_path: str) -> bool:
    """Overwrite the published list; write nothing when no lead qualifies."""
    df = live_qualified(spark, base_dir)
    if df.isEmpty():
        return False
    write_table(df, out_path, fmt="csv")
    return True


def lost_lead_extract_of(t: Tables, as_of=DEFAULT_AS_OF, intakes=tuple(LOST_EXTRACT_INTAKES),
                         excluded_reasons=tuple(LOST_EXTRACT_EXCLUDED_REASONS)) -> DataFrame:
    hist = t.status_history
    ms = H.status_milestones(hist, {k: H.STATUS_MILESTONES[k] for k in ("qualified_at", "lost_at")})
    cur = H.final_status_summary(hist).select("lead_id", "cur_status")
    dq = t.lead_tags.where(F.col("tag_id") == TAG_DISQUALIFIED).select("lead_id")
    day = date_lit(as_of)
    leads = t.leads.where((F.col("is_repeated") == 0) & ~F.col("lost_reason").isin(*excluded_reasons)
                          & L.intake_text("intake").isin(*intakes))
    x = (leads.withColumnRenamed("id", "lead_id").join(ms, "lead_id").join(cur, "lead_id")
         .join(dq, "lead_id", "left_anti")
         .where(F.to_date("lost_at").between(F.date_sub(day, 2), F.date_sub(day, 1))
                & F.col("qualified_at").isNotNull() & (F.col("cur_status") == "LOST")))
    x = role_lookup(x, _staff_names(t), "id", {"cns": "counsellor_id", "lqt": "associate_id"}, ["name"])
    return x.select("lead_id", "email", "phone", "name", local_date("created_at").alias("created_date"),
                    "cur_status", L.intake_text("intake").alias("intake"), "lost_reason",
                    F.to_date("qualified_at").alias("qualified_date"), F.to_date("lost_at").alias("lost_date"),
                    "utm_source", "utm_medium", F.col("cns_name").alias("counsellor_agent"),
                    F.col("lqt_name").alias("lqt_agent"))


def lost_lead_extract(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Qualified first-time leads of chosen intakes lost in the last two local days."""
    return lost_lead_extract_of(Tables(spark, base_dir), as_of)


def publish_lost_lead_extract(spark: SparkSession, base_dir: str, bundle_root: str,
                              as_of: str = DEFAULT_AS_OF) -> bool:
    """Write the extract as the 'lost_leads' table of the bundle; skip when empty."""
    df = lost_lead_extract(spark, base_dir, as_of)
    if df.isEmpty():
        return False
    write_table(df, f"{bundle_root.rstrip('/')}/report=lost_leads")
    return True


SHEET_COLUMNS = ["name", "phone", "email", "partner", "city", "submitted_on"]


def partner_split(t: Tables) -> tuple[DataFrame, DataFrame]:
    sheet = t.partner_leads.select(*SHEET_COLUMNS)
    return split_by_any_key(sheet, t.leads, {
        "phone": (phone_key("phone"), phone_key("phone")),
        "email": (email_key("email"), email_key("email")),
    })


def partner_leads_repeated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner dump rows whose phone or email key already belongs to a CRM lead."""
    return partner_split(Tables(spark, base_dir))[0]


def partner_leads_new(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner dump rows whose phone and email keys match no CRM lead."""
    return partner_split(Tables(spark, base_dir))[1]


def publish_partner_split(spark: SparkSession, base_dir: str, out_root: str) -> dict[str, int] | None:
    """Overwrite both published outputs and return their row counts; nothing when the sheet is empty."""
    t = Tables(spark, base_dir)
    if t.partner_leads.isEmpty():
        return None
    repeated, new = partner_split(t)
    write_table(repeated, f"{out_root.rstrip('/')}/repeated", fmt="csv")
    write_table(new, f"{out_root.rstrip('/')}/new", fmt="csv")
    counts = {"repeated": spark.read.option("header", True).csv(f"{out_root.rstrip('/')}/repeated").count(),
              "new": spark.read.option("header", True).csv(f"{out_root.rstrip('/')}/new").count()}
    return counts


def local_day_snapshot(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every leads row, all columns, created on the as-of date in local time."""
    leads = Tables(spark, base_dir).leads
    return leads.where(local_date("created_at") == date_lit(as_of))


def publish_local_day_snapshot(spark: SparkSession, base_dir: str, root: str, as_of: str = DEFAULT_AS_OF) -> str:
    """Replace the snapshot with a new committed version (readers never see it empty)."""
    return publish_version(local_day_snapshot(spark, base_dir, as_of), root)


# Reference SQL (DuckDB), default parameters.
LIVE_QUALIFIED_SQL = f"""
SELECT l.id, CAST(l.created_at + INTERVAL 330 MINUTE AS DATE) AS created_date,
  '{CRM_LINK_PREFIX}' || CAST(l.id AS VARCHAR) AS crm_link, l.name AS student_name, l.status,
  CASE WHEN lower(l.country) IN ('usa', 'united states', 'united-states', 'us') THEN 'USA'
       WHEN lower(l.country) IN ('uk', 'united kingdom', 'united-kingdom') THEN 'UK'
       WHEN lower(l.country) = 'ireland' THEN 'Ireland' WHEN lower(l.country) = 'canada' THEN 'Canada'
       WHEN lower(l.country) = 'australia' THEN 'Australia'
       WHEN lower(l.country) IN ('new zealand', 'new-zealand') THEN 'NZ'
       WHEN lower(l.country) = 'india' THEN 'India' ELSE 'ROW' END AS dest_country,
  a.first_name || ' ' || a.last_name AS lqt_agent, c.first_name || ' ' || c.last_name AS counsellor,
  l.utm_source || '-' || l.utm_medium AS utm, b.name AS branch,
  CASE WHEN month(l.intake) <= 6 THEN 'Spring ' ELSE 'Fall ' END || strftime(l.intake, '%Y') AS intake,
  l.lost_reason, CASE WHEN l.status = 'LOST' THEN 1 ELSE 0 END AS is_lost
FROM leads l JOIN lead_tags t ON t.lead_id = l.id AND t.tag_id = 246
LEFT JOIN staff a ON a.id = l.associate_id LEFT JOIN staff c ON c.id = l.counsellor_id
LEFT JOIN branches b ON b.id = l.branch_id
WHERE l.is_repeated = 0
"""

LOST_LEAD_EXTRACT_SQL = f"""
WITH m AS (
  SELECT lead_id,
    min(history_date) FILTER (WHERE status IN ('QUALIFIED', 'COUNSELLOR CONTACTED', 'PROCESSING'))
      + INTERVAL 330 MINUTE AS qualified_at,
    min(history_date) FILTER (WHERE status = 'LOST') + INTERVAL 330 MINUTE AS lost_at
  FROM status_history WHERE is_repeated = 0 GROUP BY lead_id),
cur AS (SELECT lead_id, status AS cur_status FROM status_history
        QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY history_id DESC) = 1)
SELECT l.id AS lead_id, l.email, l.phone, l.name, CAST(l.created_at + INTERVAL 330 MINUTE AS DATE) AS created_date,
  cur.cur_status, strftime(l.intake, '%m-%Y') AS intake, l.lost_reason, CAST(m.qualified_at AS DATE) AS qualified_date,
  CAST(m.lost_at AS DATE) AS lost_date, l.utm_source, l.utm_medium,
  c.first_name || ' ' || c.last_name AS counsellor_agent, a.first_name || ' ' || a.last_name AS lqt_agent
FROM leads l JOIN m ON m.lead_id = l.id JOIN cur ON cur.lead_id = l.id
LEFT JOIN staff c ON c.id = l.counsellor_id LEFT JOIN staff a ON a.id = l.associate_id
WHERE CAST(m.lost_at AS DATE) BETWEEN DATE '{DEFAULT_AS_OF}' - 2 AND DATE '{DEFAULT_AS_OF}' - 1
  AND m.qualified_at IS NOT NULL AND l.id NOT IN (SELECT lead_id FROM lead_tags WHERE tag_id = 311)
  AND l.is_repeated = 0
  AND l.lost_reason NOT IN ('wrong number', 'not an indian lead', 'junk lead', 'change of country',
                            'looking for jobs', 'secured job', 'dropped plans')
  AND strftime(l.intake, '%m-%Y') IN ('09-2025', '01-2026', '2026-09')
  AND cur.cur_status = 'LOST'
"""

_KEYS = """
  coalesce(regexp_replace(right({p}, 10), '[^0-9]', '', 'g'), '') AS pk, coalesce(lower({e}), '') AS ek"""

_PARTNER_FLAGGED = f"""
WITH b AS (SELECT {_KEYS.format(p='phone', e='email')} FROM leads),
s AS (SELECT *, {_KEYS.format(p='phone', e='email')} FROM partner_leads)
SELECT name, phone, email, partner, city, submitted_on,
  (pk <> '' AND pk IN (SELECT pk FROM b WHERE pk <> '')) OR (ek <> '' AND ek IN (SELECT ek FROM b WHERE ek <> ''))
    AS repeated
FROM s
"""

PARTNER_LEADS_REPEATED_SQL = f"""
SELECT name, phone, email, partner, city, submitted_on FROM ({_PARTNER_FLAGGED}) WHERE repeated
"""

PARTNER_LEADS_NEW_SQL = f"""
SELECT name, phone, email, partner, city, submitted_on FROM ({_PARTNER_FLAGGED}) WHERE NOT repeated
"""

LOCAL_DAY_SNAPSHOT_SQL = f"""
SELECT * FROM leads WHERE CAST(created_at + INTERVAL 330 MINUTE AS DATE) = DATE '{DEFAULT_AS_OF}'
"""
