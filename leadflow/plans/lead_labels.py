"""Per-lead labels used by the marts and reports (one row per lead)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import labels as L
from leadflow.functions.text import email_key, phone_key
from leadflow.functions.timeutil import local_time
from leadflow.operators import history as H
from leadflow.operators.lookups import branch_names, flag_pivot, has_any
from leadflow.sources.tables import read_table

# Tag ids with a fixed meaning.
TAG_OTP_VERIFIED = 66
TAG_BUSINESS_DEVELOPMENT = [85, 106, 107]
TAG_DASHBOARD_QUALIFIED = 144
TAG_SALES_DESK_DISQUALIFIED = [187, 219]
TAG_DISQUALIFIED = 311
TAG_LIVE_COUNSELLING = 246

TAG_GROUPS = {
    "otp_verified": [TAG_OTP_VERIFIED],
    "is_bd": TAG_BUSINESS_DEVELOPMENT,
    "dashboard_qualified": [TAG_DASHBOARD_QUALIFIED],
    "sd_dq": TAG_SALES_DESK_DISQUALIFIED,
    "dis_ql": [TAG_DISQUALIFIED],
}

# Associate whose leads are left out of the pre-sales counts.
EXCLUDED_ASSOCIATE_ID = 8183
# Associate id standing for the outsourced calling team.
OUTSOURCED_ASSOCIATE_ID = 8537


def _leads(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "leads")


def tag_flags_of(lead_tags: DataFrame) -> DataFrame:
    return flag_pivot(lead_tags, "lead_id", "tag_id", TAG_GROUPS)


def tag_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tagged lead, 0/1 flags of the tag groups the marts use."""
    return tag_flags_of(read_table(spark, base_dir, "lead_tags"))


def dest_country_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, destination country group from the free-text target country."""
    return _leads(spark, base_dir).select(F.col("id").alias("lead_id"),
                                          L.dest_country("country").alias("dest_country"))


def level_of_study_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, the lead mart's cleaned level of study."""
    return _leads(spark, base_dir).select(
        F.col("id").alias("lead_id"), F.lower("level_of_study").alias("level_lower"),
        L.level_of_study_class("level_of_study").alias("clean_level_of_study"))


def presales_level_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, the pre-sales report's level of study, misspellings folded in."""
    return _leads(spark, base_dir).select(F.col("id").alias("lead_id"),
                                          L.presales_level("level_of_study").alias("level_of_study"))


def intake_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, the intake term in its three spellings and the month-year text."""
    return _leads(spark, base_dir).select(
        F.col("id").alias("lead_id"), L.hybrid_intake("intake").alias("hybrid_intake"),
        L.short_intake("intake").alias("short_intake"), L.live_intake("intake").alias("live_intake"),
        L.intake_text("intake").alias("intake_text"))


def passport_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, the mart's passport label and the report's Yes/No label."""
    return _leads(spark, base_dir).select(
        F.col("id").alias("lead_id"),
        L.passport_label("has_passport", "passport_status").alias("passport_new"),
        L.yes_no("has_passport").alias("has_passport_yn"))


def nationality_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, nationality class by exact text, and walk-in label."""
    return _leads(spark, base_dir).select(
        F.col("id").alias("lead_id"), L.nationality_class("nationality").alias("clean_nationality"),
        L.walk_in("walkin_at").alias("walk_in"))


def lead_category_of(leads: DataFrame, lead_tags: DataFrame) -> DataFrame:
    bd = has_any(lead_tags, "lead_id", "tag_id", TAG_BUSINESS_DEVELOPMENT, "_lid", "_is_bd")
    return (leads.join(bd, leads["id"] == bd["_lid"], "left")
            .select(F.col("id").alias("lead_id"),
                    L.lead_category("utm_source", "utm_medium", "_is_bd").alias("lead_category"),
                    L.paid_medium("utm_medium").alias("medium")))


def lead_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, acquisition category and paid/unpaid medium."""
    return lead_category_of(_leads(spark, base_dir), read_table(spark, base_dir, "lead_tags"))


def paid_medium_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, whether the marketing medium is a paid one."""
    return _leads(spark, base_dir).select(F.col("id").alias("lead_id"),
                                          L.paid_medium("utm_medium").alias("medium"))


def score_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, qualification score bucket in steps of ten."""
    return _leads(spark, base_dir).select(F.col("id").alias("lead_id"),
                                          L.score_bucket("qualification_score").alias("score_bucket"))


def presales_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, the pre-sales marketing channel and its report rank."""
    ch = L.presales_channel("utm_source", "utm_campaign")
    return (_leads(spark, base_dir).select(F.col("id").alias("lead_id"), ch.alias("channel"))
            .withColumn("channel_rank", L.channel_rank("channel")))


def inclusion_flag(spark: SparkSession, base_dir: str,
                   excluded_associate_id: int = EXCLUDED_ASSOCIATE_ID) -> DataFrame:
    """Per lead, whether it counts in the pre-sales reports."""
    return _leads(spark, base_dir).select(
        F.col("id").alias("lead_id"),
        L.inclusion_flag("associate_id", "country", "lost_reason", excluded_associate_id)
        .alias("to_be_considered"))


def lead_assignee_class(spark: SparkSession, base_dir: str,
                        outsourced_associate_id: int = OUTSOURCED_ASSOCIATE_ID) -> DataFrame:
    """Per lead, who qualifies it, and the counsellor's branch."""
    leads = _leads(spark, base_dir)
    staff = read_table(spark, base_dir, "staff").select(F.col("id").alias("_sid"),
                                                        F.col("branch_id").alias("_branch_id"))
    out = (leads.join(staff, leads["counsellor_id"] == staff["_sid"], "left")
           .join(branch_names(read_table(spark, base_dir, "branches")), "_branch_id", "left"))
    return out.select(F.col("id").alias("lead_id"),
                      L.assignee_class("associate_id", outsourced_associate_id).alias("lead_assigned"),
                      F.col("branch_name").alias("counsellor_branch"))


def utm_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, source-medium label, always-joined pair and lead-source group."""
    return _leads(spark, base_dir).select(
        F.col("id").alias("lead_id"), L.utm_label("utm_source", "utm_medium").alias("utm"),
        L.utm_pair("utm_source", "utm_medium").alias("utm_pair"),
        L.lead_source("utm_source").alias("lead_source"))


def lost_timing_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, lost on its creation day / within seven days of creation (1 or NULL)."""
    leads = _leads(spark, base_dir)
    ms = H.status_milestones(read_table(spark, base_dir, "status_history"),
                             {"lost_at": H.STATUS_MILESTONES["lost_at"]})
    x = leads.join(ms, leads["id"] == ms["lead_id"], "left")
    created = local_time("created_at")
    lost = F.col("lost_at")
    return x.select(
        F.col("id").alias("lead_id"),
        F.when(F.to_date(created) == F.to_date(lost), 1).alias("lost_same_day"),
        F.when(F.date_add(F.to_date(created), 7).cast("timestamp_ntz") >= lost, 1).alias("lost_within_7"))


def lead_contact_keys_of(leads: DataFrame) -> DataFrame:
    return leads.select(F.col("id").alias("lead_id"), "student_id",
                        phone_key("phone").alias("phone_key"), email_key("email").alias("email_key"))


def lead_contact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, phone and email match keys."""
    return lead_contact_keys_of(_leads(spark, base_dir))


# Reference SQL (DuckDB).
TAG_FLAGS_SQL = """
SELECT lead_id,
  max(CASE WHEN tag_id = 66 THEN 1 ELSE 0 END) AS otp_verified,
  max(CASE WHEN tag_id IN (85, 106, 107) THEN 1 ELSE 0 END) AS is_bd,
  max(CASE WHEN tag_id = 144 THEN 1 ELSE 0 END) AS dashboard_qualified,
  max(CASE WHEN tag_id IN (187, 219) THEN 1 ELSE 0 END) AS sd_dq,
  max(CASE WHEN tag_id = 311 THEN 1 ELSE 0 END) AS dis_ql
FROM lead_tags WHERE tag_id IN (66, 85, 106, 107, 144, 187, 219, 311)
GROUP BY lead_id
"""

DEST_COUNTRY_LABEL_SQL = """
SELECT id AS lead_id,
  CASE WHEN lower(country) IN ('usa', 'united states', 'united-states', 'us') THEN 'USA'
       WHEN lower(country) IN ('uk', 'united kingdom', 'united-kingdom') THEN 'UK'
       WHEN lower(country) = 'ireland' THEN 'Ireland'
       WHEN lower(country) = 'canada' THEN 'Canada'
       WHEN lower(country) = 'australia' THEN 'Australia'
       WHEN lower(country) IN ('new zealand', 'new-zealand') THEN 'NZ'
       WHEN lower(country) = 'india' THEN 'India'
       WHEN lower(country) = 'germany' THEN 'Germany'
       ELSE 'ROW' END AS dest_country
FROM leads
"""

LEVEL_OF_STUDY_CLASS_SQL = """
SELECT id AS lead_id, lower(level_of_study) AS level_lower,
  CASE WHEN lower(level_of_study) LIKE '%master%' OR lower(level_of_study) IN ('mba', 'msc') THEN 'Masters'
       WHEN lower(level_of_study) LIKE '%bachelor%' OR lower(level_of_study) IN ('ug', 'graduate') THEN 'Bachelors'
       WHEN lower(level_of_study) IN ('pg-diploma', 'diploma') THEN 'Diploma'
       WHEN lower(level_of_study) = 'phd' THEN 'Phd'
       WHEN level_of_study IS NULL OR level_of_study = '' THEN 'Null'
       ELSE 'Others' END AS clean_level_of_study
FROM leads
"""

PRESALES_LEVEL_CLASS_SQL = """
SELECT id AS lead_id,
  CASE WHEN lower(level_of_study) IN ('masters', 'master', 'master''s', 'mastres', 'mastes') THEN 'Masters'
       WHEN lower(level_of_study) IN ('bachelors', 'bachelor', 'bachelor''s', 'bachlor', 'bachlors') THEN 'Bachelors'
       WHEN lower(level_of_study) = 'phd' THEN 'PhD'
       WHEN lower(level_of_study) = 'diploma' THEN 'Diploma'
       ELSE 'Blank' END AS level_of_study
FROM leads
"""

INTAKE_LABELS_SQL = """
SELECT id AS lead_id,
  coalesce(CASE WHEN month(intake) <= 6 THEN 'Spring' ELSE 'Fall' END || ',' || strftime(intake, '%Y'), 'Others')
    AS hybrid_intake,
  coalesce(CASE WHEN month(intake) <= 6 THEN 'Spring' ELSE 'Fall' END || '''' || strftime(intake, '%y'), 'Others')
    AS short_intake,
  CASE WHEN month(intake) <= 6 THEN 'Spring' ELSE 'Fall' END || ' ' || strftime(intake, '%Y') AS live_intake,
  strftime(intake, '%m-%Y') AS intake_text
FROM leads
"""

PASSPORT_LABEL_SQL = """
SELECT id AS lead_id,
  CASE WHEN has_passport IS NULL THEN '-'
       WHEN has_passport = 0 AND (passport_status ILIKE 'Applied' OR passport_status IS NULL OR passport_status = '')
         THEN 'Yes_Applied'
       WHEN has_passport = 0 AND passport_status ILIKE 'Not Applied' THEN 'No_Not Applied'
       WHEN has_passport = 1 THEN 'Has_Passport'
       ELSE passport_status END AS passport_new,
  CASE WHEN has_passport = 1 THEN 'Yes' WHEN has_passport = 0 THEN 'No' ELSE ' ' END AS has_passport_yn
FROM leads
"""

NATIONALITY_CLASS_SQL = """
SELECT id AS lead_id,
  CASE WHEN nationality = 'indian' THEN 'indian'
       WHEN nationality IS NULL OR nationality = '' THEN 'Null'
       ELSE 'Non-Indian' END AS clean_nationality,
  CASE WHEN walkin_at IS NOT NULL THEN 'Walkin' ELSE 'Remaining' END AS walk_in
FROM leads
"""

LEAD_CATEGORY_SQL = """
SELECT l.id AS lead_id,
  CASE WHEN lower(utm_source) = 'referral' AND utm_medium = 'crm' THEN 'Agent_Referral'
       WHEN lower(utm_source) = 'referral' AND utm_medium <> 'crm' THEN 'Student_Referral'
       WHEN EXISTS (SELECT 1 FROM lead_tags t WHERE t.lead_id = l.id AND t.tag_id IN (85, 106, 107))
         OR utm_source IN ('Institution - Help Desk', 'Institution - Seminar', 'institution-help-desk',
                           'institution-seminar', 'institution-sponsorship', 'business-development')
         THEN 'BD_Lead'
       ELSE 'Remaining' END AS lead_category,
  CASE WHEN utm_medium IN ('cpc', 'ppc', 'nestpick', 'paid', 'ads') THEN 'Paid' ELSE 'Unpaid' END AS medium
FROM leads l
"""

PAID_MEDIUM_LABEL_SQL = """
SELECT id AS lead_id,
  CASE WHEN utm_medium IN ('cpc', 'ppc', 'nestpick', 'paid', 'ads') THEN 'Paid' ELSE 'Unpaid' END AS medium
FROM leads
"""

SCORE_BUCKET_SQL = """
SELECT id AS lead_id,
  CASE WHEN qualification_score = 0 THEN '0'
       WHEN qualification_score > 90 THEN '91-100'
       WHEN qualification_score > 0 THEN
         CAST(CAST(ceil(qualification_score / 10) AS INT) * 10 - 9 AS VARCHAR) || '-' ||
         CAST(CAST(ceil(qualification_score / 10) AS INT) * 10 AS VARCHAR)
       ELSE 'undi' END AS score_bucket
FROM leads
"""

PRESALES_CHANNEL_SQL = """
WITH s AS (
  SELECT id, lower(trim(utm_source, ' \t\n\r' || chr(11) || chr(12))) AS src, utm_campaign FROM leads),
c AS (
  SELECT id,
    CASE WHEN src IS NULL OR src = '' THEN 'others'
         WHEN src = 'google' THEN CASE WHEN utm_campaign LIKE '%src-%' THEN 'google-search' ELSE 'google-others' END
         ELSE src END AS raw
  FROM s)
SELECT id AS lead_id,
  CASE WHEN raw IN ('google-search', 'google-others', 'unicorn-app', 'instagram', 'bing', 'moengage')
       THEN raw ELSE 'others' END AS channel,
  CASE CASE WHEN raw IN ('google-search', 'google-others', 'unicorn-app', 'instagram', 'bing', 'moengage')
            THEN raw ELSE 'others' END
       WHEN 'google-search' THEN 1 WHEN 'google-others' THEN 2 WHEN 'instagram' THEN 3
       WHEN 'unicorn-app' THEN 4 WHEN 'bing' THEN 5 WHEN 'moengage' THEN 6 ELSE 7 END AS channel_rank
FROM c
"""

INCLUSION_FLAG_SQL = """
SELECT id AS lead_id,
  CASE WHEN coalesce(associate_id = 8183, FALSE) OR coalesce(lower(country) = 'india', FALSE)
         OR coalesce(lower(lost_reason) = 'not an indian lead', FALSE) THEN 0 ELSE 1 END AS to_be_considered
FROM leads
"""

LEAD_ASSIGNEE_CLASS_SQL = """
SELECT l.id AS lead_id,
  CASE WHEN l.associate_id = 8537 THEN 'Squadstack' WHEN l.associate_id IS NOT NULL THEN 'LQT'
       ELSE 'Counsellor' END AS lead_assigned,
  b.name AS counsellor_branch
FROM leads l LEFT JOIN staff s ON s.id = l.counsellor_id LEFT JOIN branches b ON b.id = s.branch_id
"""

UTM_LABELS_SQL = """
SELECT id AS lead_id,
  CASE WHEN utm_source = 'google' AND utm_medium = 'cpc' THEN utm_source || '-' || utm_medium
       ELSE utm_source END AS utm,
  utm_source || '-' || utm_medium AS utm_pair,
  CASE WHEN upper(utm_source) = 'PARTNER' THEN 'Partner Lead'
       WHEN upper(utm_source) IN ('UNICORN-APP', 'UNICORN-STAY', 'UNICORN-STAY-HYD', 'UNICORNZ') THEN 'Cross_Sales'
       ELSE 'Digital_Marketing' END AS lead_source
FROM leads
"""

LOST_TIMING_FLAGS_SQL = """
WITH m AS (
  SELECT lead_id, min(history_date) + INTERVAL 330 MINUTE AS lost_at
  FROM status_history WHERE is_repeated = 0 AND status = 'LOST' GROUP BY lead_id)
SELECT l.id AS lead_id,
  CASE WHEN CAST(l.created_at + INTERVAL 330 MINUTE AS DATE) = CAST(m.lost_at AS DATE) THEN 1 END
    AS lost_same_day,
  CASE WHEN CAST(CAST(l.created_at + INTERVAL 330 MINUTE AS DATE) + INTERVAL 7 DAY AS TIMESTAMP) >= m.lost_at
       THEN 1 END AS lost_within_7
FROM leads l LEFT JOIN m ON m.lead_id = l.id
"""

LEAD_CONTACT_KEYS_SQL = """
SELECT id AS lead_id, student_id,
  coalesce(regexp_replace(right(phone, 10), '[^0-9]', '', 'g'), '') AS phone_key,
  coalesce(lower(email), '') AS email_key
FROM leads
"""
