"""Where a lead came from: the same person's latest earlier lead in a sister unit.

The three units (counselling, loans, housing) keep their own leads. A person is
recognised by phone or e-mail, compared by the match keys of `lead_contact_keys`.
Links are as of the lead's creation: a later lead never changes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import email_key, phone_key
from leadflow.operators.ordering import best_before, time_block
from leadflow.sources.tables import Tables

UNITS = {"counselling": "leads", "housing": "housing_leads", "loan": "loan_leads"}
LEAD = ["created_at", "status"]


def unit_leads_of(t: Tables) -> DataFrame:
    """The leads of all units: unit, lead_id, created_at, status, and their match keys."""
    parts = [t[table].select(F.lit(unit).alias("unit"), F.col("id").alias("lead_id"), *LEAD,
                             phone_key("phone").alias("phone_key"), email_key("email").alias("email_key"))
             for unit, table in UNITS.items()]
    return reduce(DataFrame.union, parts)


def _as_source(unit: str) -> Column:
    """A lead of `unit` such that the greatest is the latest; ties go to the first unit, then to the lowest id."""
    return F.when(F.col("unit") == unit, F.struct(
        "created_at", F.lit(-list(UNITS).index(unit)).alias("unit_order"), (-F.col("lead_id")).alias("id_order"),
        "unit", "lead_id", "status"))


def earlier_leads(leads: DataFrame) -> DataFrame:
    """(unit, lead_id, one struct per unit): the person's latest lead in each unit before this one was created.

    Leads that have no earlier lead anywhere may be left out.
    """
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_key").alias("key")) for kind in ("phone", "email")])
    keyed = leads.select("unit", "lead_id", *LEAD, F.explode(keys).alias("k")).select(
        "unit", "lead_id", *LEAD, "k.kind", "k.key").where("key <> ''")
    found = best_before(keyed, ["kind", "key"], "created_at", {unit: _as_source(unit) for unit in UNITS},
                        time_block("created_at"))
    return found.where(F.coalesce(*UNITS).isNotNull()).groupBy("unit", "lead_id").agg(
        *[F.max(unit).alias(unit) for unit in UNITS])


def cross_unit_lead_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lead that came from another unit, with its source: the person's latest lead there before it."""
    leads = unit_leads_of(Tables(spark, base_dir))
    source = F.greatest(*[F.when(F.col("unit") != unit, F.col(unit)) for unit in UNITS])
    found = earlier_leads(leads).select("unit", "lead_id", source.alias("source")).where("source IS NOT NULL")
    return found.join(leads.select("unit", "lead_id", *LEAD), ["unit", "lead_id"]).select(
        F.col("unit").alias("dest_unit"), F.col("lead_id").alias("dest_lead_id"),
        F.col("created_at").alias("dest_created_at"), F.col("status").alias("dest_status"),
        F.col("source.unit").alias("source_unit"), F.col("source.lead_id").alias("source_lead_id"),
        F.col("source.created_at").alias("source_created_at"), F.col("source.status").alias("source_status"))


# Reference SQL (DuckDB).
CROSS_UNIT_LEAD_LINKS_SQL = """
WITH l AS (SELECT 'counselling' AS unit, id, created_at, status, phone, email FROM leads
           UNION ALL SELECT 'loan', id, created_at, status, phone, email FROM loan_leads
           UNION ALL SELECT 'housing', id, created_at, status, phone, email FROM housing_leads),
k AS (SELECT unit, id, created_at, status, 'p' || regexp_replace(right(phone, 10), '[^0-9]', '', 'g') AS key FROM l
      UNION ALL SELECT unit, id, created_at, status, 'e' || lower(email) FROM l)
SELECT d.unit AS dest_unit, d.id AS dest_lead_id, d.created_at AS dest_created_at, d.status AS dest_status,
  s.unit AS source_unit, s.id AS source_lead_id, s.created_at AS source_created_at, s.status AS source_status
FROM k d JOIN k s ON s.key = d.key AND s.unit <> d.unit AND s.created_at < d.created_at
WHERE length(d.key) > 1
QUALIFY row_number() OVER (PARTITION BY d.unit, d.id ORDER BY s.created_at DESC, s.unit, s.id) = 1
"""
