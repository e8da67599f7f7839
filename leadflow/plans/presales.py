"""Daily pre-sales adherence report: new and qualified leads over trailing windows.

The lead base is every first-time, counted, non-partner lead created or
qualified in the 91 local days before the report day; each summary counts
base leads created in the windows yesterday / 7 / 30 / 90 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import labels as L
from leadflow.functions.timeutil import date_lit, local_date
from leadflow.operators import history as H
from leadflow.operators.lookups import branch_names, has_any
from leadflow.operators.summaries import (TRAILING_WINDOWS, complete, in_window, many_with_shares_and_total,
                                          term_sort_key, trailing_counts, with_shares_and_total)
from leadflow.plans.lead_labels import EXCLUDED_ASSOCIATE_ID, TAG_OTP_VERIFIED
from leadflow.sources.snapshots import publish_bundle
from leadflow.sources.tables import Tables

DEFAULT_AS_OF = "2026-01-01"
BASE_WINDOW_DAYS = 91


def presales_lead_base_of(t: Tables, as_of=DEFAULT_AS_OF,
                          excluded_associate_id: int = EXCLUDED_ASSOCIATE_ID,
                          counsellor_branch: bool = False) -> DataFrame:
    """One row per lead in scope; `counsellor_branch` prefers the counsellor's branch to the lead's own."""
    leads = t.leads
    if counsellor_branch:
        home = t.staff.select(F.col("id").alias("counsellor_id"), F.col("branch_id").alias("_home"))
        leads = leads.join(home, "counsellor_id", "left").withColumn("branch_id", F.coalesce("_home", "branch_id"))
    q = H.status_milestones(t.status_history, {"qualified_at": H.STATUS_MILESTONES["qualified_at"]})
    otp = has_any(t.lead_tags, "lead_id", "tag_id", [TAG_OTP_VERIFIED], "_lid", "_otp")
    day = date_lit(as_of)
    lo, hi = F.date_sub(day, BASE_WINDOW_DAYS), F.date_sub(day, 1)
    created = local_date("created_at")
    qualified = F.to_date("qualified_at")
    x = (leads.join(q, leads["id"] == q["lead_id"], "left")
         .join(otp, leads["id"] == otp["_lid"], "left")
         .join(branch_names(t.branches), leads["branch_id"] == F.col("_branch_id"), "left"))
    keep = ((created.between(lo, hi) | F.coalesce(qualified.between(lo, hi), F.lit(False)))
            & (F.col("is_repeated") == 0)
            & (F.col("lost_reason") != "not an indian lead")
            & (F.lower("utm_source") != "partner")
            & (L.inclusion_flag("associate_id", "country", "lost_reason", excluded_associate_id) == 1))
    return x.where(keep).select(
        F.col("id").alias("lead_id"), created.alias("lead_created_date"), qualified.alias("qualified_date"),
        L.presales_level("level_of_study").alias("level_of_study"),
        L.dest_country("country").alias("dest_country"),
        L.hybrid_intake("intake").alias("hybrid_intake"),
        L.presales_channel("utm_source", "utm_campaign").alias("channel"),
        F.when(F.col("_otp").isNotNull(), "Yes").otherwise("No").alias("otp_verified"),
        L.yes_no("has_passport").alias("has_passport"),
        F.col("branch_name").alias("branch"))


def presales_lead_base(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Leads in scope of the daily pre-sales report."""
    return presales_lead_base_of(Tables(spark, base_dir), as_of)


def channel_counts(base: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    counts = complete(trailing_counts(base, "channel", "lead_created_date", as_of), "channel", L.CHANNELS)
    return counts


def channel_window_counts_of(base: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return with_shares_and_total(channel_counts(base, as_of), "channel", L.channel_rank("channel"))


def channel_window_counts(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct base leads per channel in each trailing window, with averages, shares and Total."""
    return channel_window_counts_of(presales_lead_base(spark, base_dir, as_of), as_of)


def intake_counts(base: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = base.withColumn("hybrid_intake", F.coalesce("hybrid_intake", F.lit("Others")))
    return trailing_counts(b, "hybrid_intake", "lead_created_date", as_of)


def intake_window_counts_of(base: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return with_shares_and_total(intake_counts(base, as_of), "hybrid_intake",
                                 term_sort_key(F.col("hybrid_intake")))


def intake_window_counts(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct base leads per intake term in each trailing window, ordered by term, with Total."""
    return intake_window_counts_of(presales_lead_base(spark, base_dir, as_of), as_of)


#: Destination countries with summaries of their own, besides those of all leads.
SCOPES = {"all": None, "uk": "UK", "usa": "USA"}
#: Column of the lead base behind each kind of summary.
KINDS = {"stream": "level_of_study", "branch": "branch", "channel": "channel", "intake": "hybrid_intake",
         "otp": "otp_verified", "passport": "has_passport"}
SUMMARIES = [f"{kind}_{scope}" for kind in KINDS for scope in SCOPES if scope == "all" or kind not in ("otp", "passport")]


def presales_summary_of(base: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fourteen SUMMARIES: {stream, intake, branch, channel} x SCOPES, and {otp, passport} of all leads.

    Every lead counts once under each kind, with conditional counts for each scope and window. So the base is
    aggregated once; all that follows handles one row for each summary and category.
    """
    category = F.col("k.category")
    blank = category.isNull() | ((category == "") & (F.col("k.kind") != "intake"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("category"))
                      for kind, c in KINDS.items()])
    counted = base.select("dest_country", "lead_created_date", F.explode(kinds).alias("k")).groupBy(
        F.col("k.kind").alias("kind"),
        F.when(blank, F.when(F.col("k.kind") == "intake", "Others").otherwise("others")).otherwise(category).alias("category"))
    tests = {scope: F.lit(True) if country is None else F.col("dest_country") == country for scope, country in SCOPES.items()}
    counted = counted.agg(*[
        F.struct(F.lit(scope).alias("scope"), F.count_if(test).alias("leads"), *[
            F.count_if(test & in_window("lead_created_date", back, as_of)).alias(name)
            for name, back, _ in TRAILING_WINDOWS]).alias(scope) for scope, test in tests.items()])

    # an intake is shown in every scope if one of them has it yesterday; other categories where they have a lead
    seen_yesterday = F.greatest(*[F.col(f"{scope}.yesterday") for scope in SCOPES]) > 0
    rows = counted.withColumn("seen", seen_yesterday).select("kind", "category", "seen", F.explode(F.array(*SCOPES)).alias("s"))
    rows = rows.where(F.when(F.col("kind") == "intake", F.col("seen")).otherwise(F.col("s.leads") > 0)).select(
        F.concat_ws("_", "kind", "s.scope").alias("summary"), "category", *[f"s.{name}" for name, _, _ in TRAILING_WINDOWS])
    rows = rows.where(F.col("summary").isin(SUMMARIES))

    # all channels are always shown
    channels = base.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(f"channel_{scope}") for scope in SCOPES])).alias("summary"),
        F.array(*[F.lit(c) for c in L.CHANNELS]).alias("all")).select("summary", F.explode("all").alias("category"))
    names = [name for name, _, _ in TRAILING_WINDOWS]
    rows = rows.union(channels.select("*", *[F.lit(0).cast("bigint") for _ in names])).groupBy("summary", "category").agg(
        *[F.sum(name).alias(name) for name in names])
    kind = F.split_part("summary", F.lit("_"), F.lit(1))
    order = F.struct(F.when(kind == "channel", L.channel_rank("category")).alias("channel"),
                     F.when(kind == "intake", term_sort_key(F.col("category"))).alias("term"), "category")
    return many_with_shares_and_total(rows, SUMMARIES, order)


def presales_summary(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All fourteen pre-sales summaries as one long table keyed by (summary, category)."""
    return presales_summary_of(presales_lead_base_of(Tables(spark, base_dir), as_of, counsellor_branch=True), as_of)


def publish_presales_report(spark: SparkSession, base_dir: str, out_root: str,
                            as_of: str = DEFAULT_AS_OF) -> list[str]:
    """Write every summary and show them together; `snapshots.read_bundle` reads them. They are computed once."""
    rows = presales_summary(spark, base_dir, as_of).persist()
    try:
        return publish_bundle(spark, {name: rows.where(F.col("summary") == name).drop("summary") for name in SUMMARIES},
                              out_root)
    finally:
        rows.unpersist()


# Reference SQL (DuckDB) with the default as_of.
PRESALES_LEAD_BASE_SQL = f"""
WITH q AS (SELECT lead_id, min(history_date) + INTERVAL 330 MINUTE AS qualified_at FROM status_history
           WHERE is_repeated = 0 AND status IN ('QUALIFIED', 'COUNSELLOR CONTACTED', 'PROCESSING') GROUP BY lead_id),
x AS (
  SELECT l.*, CAST(l.created_at + INTERVAL 330 MINUTE AS DATE) AS cd, CAST(q.qualified_at AS DATE) AS qd
  FROM leads l LEFT JOIN q ON q.lead_id = l.id)
SELECT x.id AS lead_id, cd AS lead_created_date, qd AS qualified_date,
  CASE WHEN lower(level_of_study) IN ('masters', 'master', 'master''s', 'mastres', 'mastes') THEN 'Masters'
       WHEN lower(level_of_study) IN ('bachelors', 'bachelor', 'bachelor''s', 'bachlor', 'bachlors') THEN 'Bachelors'
       WHEN lower(level_of_study) = 'phd' THEN 'PhD' WHEN lower(level_of_study) = 'diploma' THEN 'Diploma'
       ELSE 'Blank' END AS level_of_study,
  CASE WHEN lower(country) IN ('usa', 'united states', 'united-states', 'us') THEN 'USA'
       WHEN lower(country) IN ('uk', 'united kingdom', 'united-kingdom') THEN 'UK'
       WHEN lower(country) = 'ireland' THEN 'Ireland' WHEN lower(country) = 'canada' THEN 'Canada'
       WHEN lower(country) = 'australia' THEN 'Australia' WHEN lower(country) IN ('new zealand', 'new-zealand') THEN 'NZ'
       WHEN lower(country) = 'india' THEN 'India' WHEN lower(country) = 'germany' THEN 'Germany'
       ELSE 'ROW' END AS dest_country,
  coalesce(CASE WHEN month(intake) <= 6 THEN 'Spring' ELSE 'Fall' END || ',' || strftime(intake, '%Y'), 'Others')
    AS hybrid_intake,
  c.channel,
  CASE WHEN x.id IN (SELECT lead_id FROM lead_tags WHERE tag_id = 66) THEN 'Yes' ELSE 'No' END AS otp_verified,
  CASE WHEN has_passport = 1 THEN 'Yes' WHEN has_passport = 0 THEN 'No' ELSE ' ' END AS has_passport,
  b.name AS branch
FROM x
LEFT JOIN branches b ON b.id = x.branch_id
LEFT JOIN (
  SELECT id AS cid,
    CASE WHEN s IS NULL OR s = '' THEN 'others'
         WHEN s = 'google' THEN CASE WHEN utm_campaign LIKE '%src-%' THEN 'google-search' ELSE 'google-others' END
         WHEN s IN ('unicorn-app', 'instagram', 'bing', 'moengage') THEN s ELSE 'others' END AS channel
  FROM (SELECT id, utm_campaign, lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
        AS s FROM leads)) c ON c.cid = x.id
WHERE (cd BETWEEN DATE '{DEFAULT_AS_OF}' - 91 AND DATE '{DEFAULT_AS_OF}' - 1
       OR qd BETWEEN DATE '{DEFAULT_AS_OF}' - 91 AND DATE '{DEFAULT_AS_OF}' - 1)
  AND is_repeated = 0 AND lost_reason <> 'not an indian lead' AND lower(utm_source) <> 'partner'
  AND NOT (coalesce(associate_id = 8183, FALSE) OR coalesce(lower(country) = 'india', FALSE)
           OR coalesce(lower(lost_reason) = 'not an indian lead', FALSE))
"""


def _window_sql(category: str, cats_cte: str, order_expr: str) -> str:
    y = f"(DATE '{DEFAULT_AS_OF}' - 1)"
    return f"""
WITH base AS ({PRESALES_LEAD_BASE_SQL}),
cats AS ({cats_cte}),
c AS (
  SELECT cats.cat AS {category},
    count(DISTINCT b.lead_id) FILTER (WHERE b.lead_created_date = {y}) AS yesterday,
    count(DISTINCT b.lead_id) FILTER (WHERE b.lead_created_date BETWEEN {y} - 6 AND {y}) AS last_7,
    count(DISTINCT b.lead_id) FILTER (WHERE b.lead_created_date BETWEEN {y} - 29 AND {y}) AS last_30,
    count(DISTINCT b.lead_id) FILTER (WHERE b.lead_created_date BETWEEN {y} - 89 AND {y}) AS last_90
  FROM cats LEFT JOIN base b ON b.{category} = cats.cat GROUP BY cats.cat),
s AS (
  SELECT *, CAST(row_number() OVER (ORDER BY {order_expr}) AS INT) AS sort_order,
    sum(yesterday) OVER () AS t1, sum(last_7) OVER () AS t7, sum(last_30) OVER () AS t30, sum(last_90) OVER () AS t90
  FROM c),
body AS (
  SELECT {category}, sort_order,
    yesterday, CASE WHEN t1 = 0 THEN '0%' ELSE CAST(CAST(round_even(yesterday / t1 * 100, 0) AS BIGINT) AS VARCHAR) || '%' END
      AS share_yesterday,
    last_7, CAST(round_even(last_7 / 7, 0) AS BIGINT) AS last_7_avg,
    CASE WHEN t7 = 0 THEN '0%' ELSE CAST(CAST(round_even(last_7 / t7 * 100, 0) AS BIGINT) AS VARCHAR) || '%' END
      AS share_last_7,
    last_30, CAST(round_even(last_30 / 30, 0) AS BIGINT) AS last_30_avg,
    CASE WHEN t30 = 0 THEN '0%' ELSE CAST(CAST(round_even(last_30 / t30 * 100, 0) AS BIGINT) AS VARCHAR) || '%' END
      AS share_last_30,
    last_90, CAST(round_even(last_90 / 90, 0) AS BIGINT) AS last_90_avg,
    CASE WHEN t90 = 0 THEN '0%' ELSE CAST(CAST(round_even(last_90 / t90 * 100, 0) AS BIGINT) AS VARCHAR) || '%' END
      AS share_last_90
  FROM s)
SELECT * FROM body
UNION ALL
SELECT 'Total', CAST(count(*) + 1 AS INT), coalesce(sum(yesterday), 0), '100%', coalesce(sum(last_7), 0),
  coalesce(sum(last_7_avg), 0), '100%', coalesce(sum(last_30), 0), coalesce(sum(last_30_avg), 0), '100%',
  coalesce(sum(last_90), 0), coalesce(sum(last_90_avg), 0), '100%'
FROM body
"""


CHANNEL_WINDOW_COUNTS_SQL = _window_sql(
    "channel",
    "SELECT unnest(['google-search', 'google-others', 'instagram', 'unicorn-app', 'bing', 'moengage', 'others']) "
    "AS cat",
    "list_position(['google-search', 'google-others', 'instagram', 'unicorn-app', 'bing', 'moengage', 'others'], "
    "channel)")

INTAKE_WINDOW_COUNTS_SQL = _window_sql(
    "hybrid_intake",
    f"SELECT DISTINCT hybrid_intake AS cat FROM ({PRESALES_LEAD_BASE_SQL})",
    "CASE WHEN hybrid_intake = 'Others' THEN 2 "
    "WHEN split_part(hybrid_intake, ',', 1) IN ('Spring', 'Fall') "
    "AND TRY_CAST(split_part(hybrid_intake, ',', 2) AS INT) IS NOT NULL THEN 0 ELSE 1 END, "
    "TRY_CAST(split_part(hybrid_intake, ',', 2) AS INT), "
    "CASE WHEN split_part(hybrid_intake, ',', 1) = 'Spring' THEN 0 ELSE 1 END, hybrid_intake")
