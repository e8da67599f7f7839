"""Loss analysis: lost reasons grouped into themes, and enrolment propensity of open leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.tables import Tables

# Themes of lost reasons: theme -> phrases looked for in the normalised reason
# (lower case, '-' and '_' read as spaces, spaces collapsed). First theme wins.
LOST_REASON_THEMES = {
    "out_of_scope": ["not an indian lead", "change of country", "looking for job", "secured job", "indian university"],
    "unreachable": ["not responding", "not reachable", "no response", "not answering", "wrong number",
                    "switched off", "invalid number"],
    "data_quality": ["junk", "duplicate", "test lead", "spam", "fake"],
    "competitor": ["applied elsewhere", "other agent", "competitor", "applied directly", "already applied"],
    "financial": ["budget", "finance", "fee", "loan", "afford"],
    "eligibility": ["low score", "not eligible", "eligibility", "ielts", "gap"],
    "not_interested": ["not interested", "dropped plan", "change of plan", "no longer", "not planning"],
}


def reason_key(c) -> Column:
    """Normalised lost reason: lower case, '-' and '_' as spaces, trimmed, single spaces."""
    t = F.lower(F.col(c) if isinstance(c, str) else c)
    t = F.regexp_replace(t, r"[-_]+", " ")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def lost_reason_theme(key: Column) -> Column:
    expr = F.when(key.isNull() | (key == ""), "unspecified")
    for theme, phrases in LOST_REASON_THEMES.items():
        cond = F.lit(False)
        for p in phrases:
            cond = cond | key.contains(p)
        expr = expr.when(cond, theme)
    return expr.otherwise("other")


def lost_reason_grouping_of(leads: DataFrame) -> DataFrame:
    lost = leads.where(F.col("status") == "LOST")
    key = reason_key("lost_reason")
    return lost.select(F.col("id").alias("lead_id"), "lost_reason", key.alias("reason_key"),
                       lost_reason_theme(key).alias("theme"))


def lost_reason_grouping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lost lead: its lost reason, the normalised reason and the theme it belongs to."""
    return lost_reason_grouping_of(Tables(spark, base_dir).leads)


def lost_theme_summary(grouped: DataFrame) -> DataFrame:
    """Leads per theme with their share of all lost leads."""
    counts = grouped.groupBy("theme").agg(F.count("*").alias("leads"))
    total = grouped.select(F.count("*")).scalar()
    return counts.withColumn("share", F.col("leads") / total)


LOST_REASON_GROUPING_SQL = """
WITH k AS (SELECT id AS lead_id, lost_reason,
  trim(regexp_replace(regexp_replace(lower(lost_reason), '[-_]+', ' ', 'g'), '\\s+', ' ', 'g')) AS reason_key
  FROM leads WHERE status = 'LOST')
SELECT lead_id, lost_reason, reason_key,
  CASE WHEN reason_key IS NULL OR reason_key = '' THEN 'unspecified'
       WHEN regexp_matches(reason_key, 'not an indian lead|change of country|looking for job|secured job|indian university')
         THEN 'out_of_scope'
       WHEN regexp_matches(reason_key, 'not responding|not reachable|no response|not answering|wrong number|switched off|invalid number')
         THEN 'unreachable'
       WHEN regexp_matches(reason_key, 'junk|duplicate|test lead|spam|fake') THEN 'data_quality'
       WHEN regexp_matches(reason_key, 'applied elsewhere|other agent|competitor|applied directly|already applied')
         THEN 'competitor'
       WHEN regexp_matches(reason_key, 'budget|finance|fee|loan|afford') THEN 'financial'
       WHEN regexp_matches(reason_key, 'low score|not eligible|eligibility|ielts|gap') THEN 'eligibility'
       WHEN regexp_matches(reason_key, 'not interested|dropped plan|change of plan|no longer|not planning')
         THEN 'not_interested'
       ELSE 'other' END AS theme
FROM k
"""
