"""Student housing: leads lost or turned opportunity, and booking initiations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.timeutil import date_lit, full_name, local_date, local_time
from leadflow.operators.lookups import role_lookup, staff_names
from leadflow.plans.presales import DEFAULT_AS_OF
from leadflow.sources.tables import Tables

HOUSING_INTAKES = ["2025-09", "2026-01", "2026-09"]
# Lost reasons that rule out another call, in lower case.
CLOSED_REASONS = ["junk lead", "test automation junk leads", "just enquiring"]
CROSS_SOLD_DAYS = 45
BOOKING_INITIATED_TAG = 132
DAY_START_HOURS = 6  # forms filled before 06:00 count for the day before


def year_month(intake: str) -> Column:
    """'2026-01' of an intake written YYYY-MM or MM-YYYY."""
    return F.regexp_replace(intake, r"^(\d{2})-(\d{4})$", "$2-$1")


def housing_lost_extracts(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                          intakes: tuple[str, ...] = tuple(HOUSING_INTAKES)) -> DataFrame:
    """Indian housing leads of chosen intakes that were lost or became an opportunity in the last two local days.

    `extract` is lost (first-time leads that are still lost, for a reason that allows another call) or opportunity
    (not lost since). Leads that the loan unit handed over in the last 45 days are left out. A lead lost without a
    reason is not listed.
    """
    t = Tables(spark, base_dir)
    day = date_lit(as_of)

    def recent(c: str) -> Column:
        return local_date(c).between(F.date_sub(day, 2), F.date_sub(day, 1))

    lost = ((F.col("status") == "LOST") & recent("lost_at") & (F.col("is_repeated") == 0)
            & ~F.lower("lost_reason").isin(CLOSED_REASONS))
    extract = F.when(lost, "lost").when((F.col("status") != "LOST") & recent("opportunity_at"), "opportunity")
    handed_over = F.exists("cross_sales", lambda x: (x["source_unit"] == "loan") & (
        x["dest_lead_created_at"] >= F.date_sub(day, CROSS_SOLD_DAYS).cast("timestamp_ntz")))
    rows = t.housing_leads.where((F.lower("nationality") == "india") & year_month("intake").isin(*intakes)
                                 & ~F.coalesce(handed_over, F.lit(False))).withColumn("extract", extract)
    rows = role_lookup(rows.where("extract IS NOT NULL"), staff_names(t.staff), "staff_id", {"agent": "agent_id"},
                       ["staff_name"])
    return rows.select(
        "extract", F.col("id").alias("lead_id"), "email", "phone", "name", local_date("created_at").alias("created_date"),
        "status", "nationality", F.col("agent_staff_name").alias("agent_name"), "lost_reason", "movein",
        year_month("intake").alias("intake"), "utm_source", "utm_medium",
        F.when(F.col("extract") == "lost", local_date("lost_at")).alias("lost_date"),
        local_date("opportunity_at").alias("opportunity_date"))


def booking_initiations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active booking initiation forms, newest first, one row per form.

    `booking_date` is that of the form's latest conversion, `converted` tells whether it has one.
    """
    t = Tables(spark, base_dir)
    forms = t.housing_leads.select(
        F.col("id").alias("lead_id"), F.col("status").alias("lead_status"), "agent_id", "sales_ops_agent_id",
        F.when(F.array_contains("tags", BOOKING_INITIATED_TAG), "yes").otherwise("no").alias("booking_initiated"),
        F.explode("booking_forms").alias("f")).where("f.is_active = 1")
    forms = role_lookup(forms, staff_names(t.staff), "staff_id",
                        {"sales": "agent_id", "ops": "sales_ops_agent_id"}, ["staff_name"])
    filled = local_time(F.col("f.created_at"))
    return forms.select(
        F.col("f.id").alias("form_id"), "lead_id", full_name("f.first_name", "f.last_name").alias("student_name"),
        "f.property_manager", F.col("f.property_name").alias("property"), F.col("sales_staff_name").alias("sales_agent"),
        F.col("ops_staff_name").alias("ops_agent"), filled.alias("filled_at"),
        F.to_date(filled - F.expr(f"INTERVAL {DAY_START_HOURS} HOURS")).alias("filled_date"), "lead_status",
        F.lower("f.booking_type").alias("booking_type"), "f.kind", "booking_initiated", "f.cancel_reason",
        F.expr("array_max(f.conversions.booking_date)").alias("booking_date"),
        F.coalesce(F.size("f.conversions") > 0, F.lit(False)).alias("converted")).orderBy(F.desc("form_id"))


# Reference SQL (DuckDB).
BOOKING_INITIATIONS_SQL = """
SELECT f.id AS form_id, h.id AS lead_id, f.first_name || ' ' || f.last_name AS student_name, f.property_manager,
  f.property_name AS property, s.first_name || ' ' || s.last_name AS sales_agent,
  o.first_name || ' ' || o.last_name AS ops_agent, f.created_at + INTERVAL 330 MINUTE AS filled_at,
  (f.created_at - INTERVAL 30 MINUTE)::DATE AS filled_date, h.status AS lead_status,
  lower(f.booking_type) AS booking_type, f.kind,
  CASE WHEN list_contains(h.tags, 132) THEN 'yes' ELSE 'no' END AS booking_initiated, f.cancel_reason,
  list_max([c.booking_date FOR c IN f.conversions]) AS booking_date, coalesce(len(f.conversions), 0) > 0 AS converted
FROM (SELECT *, unnest(booking_forms) AS f FROM housing_leads) h
LEFT JOIN staff s ON s.id = h.agent_id LEFT JOIN staff o ON o.id = h.sales_ops_agent_id
WHERE f.is_active = 1
"""
