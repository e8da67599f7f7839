"""Education loans: the lead mart, stage times, partner and lender marts, lost extracts, conversion uploads.

Each loan lead carries its calls, and each application its audit, processing
entities and booking forms, as lists. They are reduced inside their row, so
the only shuffles are those of the status audit, the applications and the
staff lookup. Texts are typed by hand: spellings are compared in lower case
with spaces read as hyphens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import labels as L
from leadflow.functions.sqltext import case, expr, in_list, q
from leadflow.functions.timeutil import date_lit, local_date, local_time
from leadflow.operators import history as H
from leadflow.operators.ledger import append_unsent
from leadflow.operators.lookups import role_lookup, staff_names
from leadflow.plans.presales import DEFAULT_AS_OF
from leadflow.sources.tables import Tables

# Destination countries of loan leads: as for counselling, with the continent as one group.
LOAN_COUNTRY_GROUPS = {k: v for k, v in L.COUNTRY_GROUPS.items() if k != "Germany"} | {
    "EUR": ["germany", "switzerland", "italy", "poland", "netherlands", "denmark", "austria", "finland", "france",
            "spain", "portugal", "hungary"]}
# Loan amounts: highest amount of each bucket and its label (L = 100,000; cr = 10,000,000).
AMOUNT_BUCKETS = [(2_000_000, "0-20 L"), (4_000_000, "20-40 L"), (6_000_000, "40-60 L"), (8_000_000, "60-80 L"),
                  (10_000_000, "80-100 L")]
AMOUNT_OVER = "> 1 cr"
# UTM sources of leads handed over by the sister units.
SISTER_SOURCES = ["counselling-desk", "housing-desk"]
# Leads nobody can offer a loan.
UNSERVED_REASONS = ["not-applied", "indian-university", "junk-lead", "low-loan-amount"]
NOT_APPLIED = "not-applied"
PIPELINE_STATUSES = ["CREATED", "LOGGED_IN", "SANCTIONED", "PF_CONFIRMED"]

LOAN_MILESTONES = {
    "contacted_at": ["CONTACTED", "PROCESSING", "IMPORTANT"],
    "processing_at": ["PROCESSING", "IMPORTANT"],
    "important_at": ["IMPORTANT"],
    "opportunity_at": ["OPPORTUNITY"],
}
LOAN_STAGES = {"sanctioned_at": ["SANCTIONED"], "disbursed_at": ["DISBURSED"], "pf_confirmed_at": ["PF_CONFIRMED"]}

# Lender's view of an application, from its status.
LENDER_STATUS_GROUPS = {
    "Yet_to_Connect": ["YET_TO_CONNECT"],
    "Contacted": ["UNDER_DISCUSSION", "NO_PRODUCT_OR_NOT_ELIGIBLE", "ALREADY_PROCESSED", "FUTURE_DATE"],
    "Not_Responding": ["NOT_RESPONDING"],
    "Doable": ["AWAITING_DOCS", "READY_TO_LOGIN", "LOGGED_IN", "SANCTIONED"],
    "PF_Confirmed": ["PF_CONFIRMED", "YES", "PARTIALLY_PAID", "NOT_REQUIRED"],
    "Disbursement": ["DISBURSEMENT"],
    "Rejected": ["REJECTED"],
}
# Flags of a processing entity, from its status.
ENTITY_FLAGS = {
    "logged_in_flag": ["LOGGED_IN", "POST_LOGGED_IN_REJECTED", "POST_SANCTION_REJECTED", "SANCTIONED"],
    "pre_logged_in_rejected_flag": ["PRE_LOGGED_IN_REJECTED"],
    "post_logged_in_rejected_flag": ["POST_LOGGED_IN_REJECTED"],
    "sanctioned_flag": ["SANCTIONED", "POST_SANCTION_REJECTED"],
    "true_sanctioned_flag": ["SANCTIONED"],
    "post_sanction_rejected_flag": ["POST_SANCTION_REJECTED"],
}

LOGIN_AUDIT_SINCE = "2024-12-10"  # the application audit records log-ins from this day on
PARTNER_SINCE = "2023-01-01"
LENDER_SINCE = "2025-09-01"
UPLOAD_SINCE = "2025-06-06"
CATERABLE_SINCE = "2025-06-10"


def spelled(c: str) -> str:
    """SQL text of a hand-typed value in lower case with hyphens for spaces."""
    return f"replace(lower(trim({c})), ' ', '-')"


def amount_bucket(amount: str) -> Column:
    """Bucket label of a loan amount; NULL for a missing or negative one."""
    return expr(case([(f"{amount} IS NULL OR {amount} < 0", "NULL")]
                     + [(f"{amount} <= {high}", q(label)) for high, label in AMOUNT_BUCKETS], q(AMOUNT_OVER)))


def first_logins(applications: DataFrame, audit_since: str = LOGIN_AUDIT_SINCE) -> DataFrame:
    """(lead_id, logged_in_at): earliest UTC log-in at any partner.

    At one partner the audit's log-in counts; without one, that of its processing entities.
    """
    audit = (f"array_min(transform(filter(history, h -> h.status = 'LOGGED_IN' "
             f"AND h.history_date >= TIMESTAMP_NTZ '{audit_since} 00:00:00'), h -> h.history_date))")
    by_partner = applications.groupBy("lead_id", "loan_partner_id").agg(
        F.min(F.expr(audit)).alias("audit"), F.min(F.expr("array_min(entities.logged_in_at)")).alias("entity"))
    return by_partner.groupBy("lead_id").agg(F.min(F.coalesce("audit", "entity")).alias("logged_in_at")).where(
        "logged_in_at IS NOT NULL")


def last_changes(history: DataFrame) -> DataFrame:
    """(lead_id, last_change_at, previous): local time of the latest real change, and the status before the last one."""
    return H.status_transitions(history).groupBy("lead_id").agg(
        local_time(F.max("history_date")).alias("last_change_at"),
        F.max_by("previous_status", "history_id").alias("previous"))


def latest_opportunities(history: DataFrame) -> DataFrame:
    """(lead_id, last_opportunity_at): local time at which a lead last became an opportunity."""
    return H.status_transitions(history).where("status = 'OPPORTUNITY'").groupBy("lead_id").agg(
        local_time(F.max("history_date")).alias("last_opportunity_at"))


def loan_lead_mart_of(t: Tables) -> DataFrame:
    audit = t.loan_status_history
    # repeated calls are copies with one id; the list stays inside its row
    calls = t.loan_leads.withColumn("calls", F.array_distinct("calls")).withColumnRenamed("id", "lead_id")
    x = (calls.join(last_changes(audit), "lead_id", "left")
         .join(H.status_milestones(audit, LOAN_MILESTONES), "lead_id", "left")
         .join(latest_opportunities(audit), "lead_id", "left")
         .join(first_logins(t.loan_applications), "lead_id", "left"))
    x = role_lookup(x, staff_names(t.staff), "staff_id",
                    {"agent": "agent_id", "sanction_agent": "sanction_agent_id", "am_agent": "am_agent_id"},
                    ["staff_name"])
    created, lost = local_time("created_at"), F.col("status") == "LOST"
    source = "lower(utm_source)"
    unserved = (f"coalesce({spelled('lost_reason')} IN ({in_list(UNSERVED_REASONS)}), false) "
                f"OR coalesce({spelled('admission_status')} = '{NOT_APPLIED}', false)")

    def flag(test: Column) -> Column:
        return F.when(test, 1).otherwise(0)

    return x.select(
        "lead_id", "name", created.alias("created_at"), local_date("created_at").alias("created_date"),
        L.dest_country("country", LOAN_COUNTRY_GROUPS).alias("dest_country"),
        "utm_source", "utm_medium", "utm_campaign", L.utm_label("utm_source", "utm_medium").alias("utm"),
        L.paid_medium("utm_medium").alias("channel"),
        expr(case([(f"{source} = 'partner'", "'Partner Lead'"),
                   (f"{source} IN ({in_list(SISTER_SOURCES)})", "'Cross_Sales'")], "'Digital_Marketing'"))
        .alias("lead_source"),
        F.upper("admission_status").alias("admission_status"), "loan_amount",
        amount_bucket("loan_amount").alias("amount_bucket"), F.upper("loan_type").alias("loan_type"),
        "status", F.upper("lost_reason").alias("lost_reason"), "is_repeated", "is_renewed",
        local_time("array_min(calls.created_at)").alias("first_call_at"),
        local_time("array_max(calls.created_at)").alias("last_call_at"),
        F.coalesce(F.size("calls"), F.lit(0)).alias("calls"),
        F.coalesce(F.expr("size(filter(calls, c -> upper(c.status) = 'COMPLETED'))"), F.lit(0)).alias("answered_calls"),
        "last_change_at", F.when(lost, F.col("previous")).alias("status_before_lost"),
        flag(lost & (F.to_date("last_change_at") == F.to_date(created))).alias("lost_same_day"),
        flag(lost & (F.col("last_change_at") <= created + F.expr("INTERVAL 7 DAYS"))).alias("lost_within_7"),
        flag(lost).alias("is_lost"), flag(F.col("status").isin(PIPELINE_STATUSES)).alias("in_pipeline"),
        F.expr(f"CASE WHEN {unserved} THEN 0 ELSE 1 END").alias("caterable"),
        F.col("agent_staff_name").alias("agent_name"), F.col("sanction_agent_staff_name").alias("sanction_agent_name"),
        F.col("am_agent_staff_name").alias("am_agent_name"),
        *LOAN_MILESTONES, "last_opportunity_at", local_time("logged_in_at").alias("logged_in_at"), local_time("updated_at").alias("updated_at"))


def loan_lead_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-lead education-loan mart, one row per loan lead."""
    return loan_lead_mart_of(Tables(spark, base_dir))


def loan_stage_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage dates and local times of assigned first-time loan leads that reached a stage or have a booking.

    The booking partner is that of the latest booking form (of the highest form id on equal dates).
    """
    t = Tables(spark, base_dir)
    forms = t.loan_applications.select("lead_id", F.explode("booking_forms").alias("f"))
    booking = forms.groupBy("lead_id").agg(F.max_by("f", F.struct("f.date_of_booking", "f.id")).alias("f")).select(
        "lead_id", F.col("f.date_of_booking").alias("booking_date"), F.col("f.partner_name").alias("booking_partner"))
    leads = t.loan_leads.where("is_repeated = 0 AND agent_id IS NOT NULL").select(F.col("id").alias("lead_id"))
    logins = first_logins(t.loan_applications).select("lead_id", local_time("logged_in_at").alias("logged_in_at"))
    x = (leads.join(H.status_milestones(t.loan_status_history, LOAN_STAGES), "lead_id", "left")
         .join(logins, "lead_id", "left").join(booking, "lead_id", "left"))
    times = ["logged_in_at", *LOAN_STAGES]
    return x.where(F.coalesce(*times, F.col("booking_date").cast("timestamp_ntz")).isNotNull()).select(
        "lead_id", *[F.to_date(c).alias(c[:-3] + "_date") for c in times], *times, "booking_date", "booking_partner")


# Columns of the lead mart that the partner and lender marts repeat.
SHARED_LEAD_COLUMNS = ["dest_country", "lead_source", "channel", "utm", "utm_source", "utm_medium", "utm_campaign",
                       "admission_status", "amount_bucket", "loan_type", "lost_reason", "is_repeated", "is_renewed",
                       "caterable", "agent_name", "sanction_agent_name", "am_agent_name"]


def _lead_columns(mart: DataFrame) -> DataFrame:
    return mart.select("lead_id", F.col("name").alias("lead_name"), F.col("created_date").alias("lead_created_date"),
                       F.col("status").alias("lead_status"), *SHARED_LEAD_COLUMNS)


def loan_partner_mart_of(t: Tables, mart: DataFrame, since: str = PARTNER_SINCE) -> DataFrame:
    entities = t.loan_applications.select(
        "lead_id", F.col("id").alias("application_id"), "loan_partner_id", "partner_name",
        F.explode("entities").alias("e")).where(F.col("e.created_at") >= F.lit(since).cast("timestamp_ntz"))
    status = F.upper("e.status")
    flags = [F.when(status.isin(values), 1).otherwise(0).alias(name) for name, values in ENTITY_FLAGS.items()]
    rows = entities.select(
        F.col("e.id").alias("entity_id"), "application_id", "lead_id", "loan_partner_id", "partner_name",
        status.alias("partner_status"), local_time(F.col("e.created_at")).alias("created_at"),
        local_time(F.col("e.process_end_at")).alias("process_end_at"), "e.rejection_reason",
        local_time(F.col("e.updated_at")).alias("updated_at"), *flags,
        F.when(F.col("e.process_end_at").isNull(), 1).otherwise(0).alias("is_open"))
    return rows.join(_lead_columns(mart), "lead_id", "left").select(*rows.columns, *_lead_columns(mart).columns[1:])


def loan_partner_mart(spark: SparkSession, base_dir: str, since: str = PARTNER_SINCE) -> DataFrame:
    """One row per loan processing entity created since a date, with stage flags and its lead's labels."""
    t = Tables(spark, base_dir)
    return loan_partner_mart_of(t, loan_lead_mart_of(t), since)


def lender_mart_of(t: Tables, mart: DataFrame, since: str = LENDER_SINCE) -> DataFrame:
    rows = t.loan_applications.where(local_date("created_at") >= date_lit(since)).select(
        F.col("id").alias("application_id"), "lead_id", "loan_partner_id", "partner_name", "lender_id", "lender_name",
        F.col("status").alias("application_status"),
        expr(L.grouped_sql("status", LENDER_STATUS_GROUPS, "Unknown")).alias("lender_status"),
        F.col("loan_amount").alias("application_amount"), local_time("created_at").alias("created_at"))
    return rows.join(_lead_columns(mart), "lead_id", "left").select(*rows.columns, *_lead_columns(mart).columns[1:])


def lender_mart(spark: SparkSession, base_dir: str, since: str = LENDER_SINCE) -> DataFrame:
    """One row per loan application created since a local date, with its status as lenders group it."""
    t = Tables(spark, base_dir)
    return lender_mart_of(t, loan_lead_mart_of(t), since)


def loan_lost_extracts(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First-time loan leads of three calling lists, from the two local days before `as_of`.

    `extract` is not_applied or not_responding (lost for that reason) or opportunity (became one and still is).
    """
    t = Tables(spark, base_dir)
    day = date_lit(as_of)

    def recent(c: str) -> Column:
        return F.to_date(c).between(F.date_sub(day, 2), F.date_sub(day, 1))

    reason = F.expr(spelled("lost_reason"))
    extract = (F.when((F.col("status") == "LOST") & recent("last_change_at") & (reason == "not-applied"), "not_applied")
               .when((F.col("status") == "LOST") & recent("last_change_at") & (reason == "not-responding"),
                     "not_responding")
               .when((F.col("status") == "OPPORTUNITY") & recent("last_opportunity_at"), "opportunity"))
    rows = loan_lead_mart_of(t).where("is_repeated = 0").withColumn("extract", extract).where("extract IS NOT NULL")
    contacts = t.loan_leads.select(F.col("id").alias("lead_id"), "phone", "email")
    return rows.join(contacts, "lead_id").select(
        "extract", "lead_id", F.col("name").alias("lead_name"), "created_date",
        F.when(F.col("status") == "LOST", F.to_date("last_change_at")).alias("lost_date"), "status", "lost_reason",
        "agent_name", "utm_source", "utm_medium", "phone", "email")


def _uploads(leads: DataFrame, name: str, since: str) -> DataFrame:
    """First-time leads from a search advert that a loan can be offered to, as rows of the advertiser's upload sheet.

    A lead counts if its lost reason or its admission status allows a loan; a missing value alone allows nothing.
    """
    served = (f"{spelled('lost_reason')} NOT IN ({in_list(UNSERVED_REASONS)}) "
              f"OR {spelled('admission_status')} <> '{NOT_APPLIED}'")
    return leads.where((F.lower("utm_source") == "google") & (local_date("created_at") >= date_lit(since))
                       & (F.col("is_repeated") == 0) & (F.col("gclid") != "") & F.expr(served)).select(
        "email", F.col("phone").alias("phone_number"), F.lit(name).alias("conversion_name"),
        F.date_format(local_time("created_at"), "yyyy-MM-dd'T'HH:mm:ss'+05:30'").alias("conversion_time"))


def conversion_caterable(spark: SparkSession, base_dir: str, since: str = CATERABLE_SINCE) -> DataFrame:
    """Upload list of advert leads that a loan can be offered to; each run replaces the last list."""
    return _uploads(Tables(spark, base_dir).loan_leads, "EC for Caterable Leads", since)


def conversion_qualified(spark: SparkSession, base_dir: str, since: str = UPLOAD_SINCE) -> DataFrame:
    """Upload list of those advert leads that also reached PROCESSING since the date."""
    t = Tables(spark, base_dir)
    reached = t.loan_status_history.where("status = 'PROCESSING'").groupBy("lead_id").agg(
        F.min("history_date").alias("at")).where(local_date("at") >= date_lit(since))
    return _uploads(t.loan_leads.join(reached, F.col("id") == F.col("lead_id"), "left_semi"), "EC Qualified", since)


def send_qualified_conversions(spark: SparkSession, base_dir: str, ledger_path: str,
                               since: str = UPLOAD_SINCE) -> DataFrame:
    """Append the qualified conversions that the upload ledger does not hold yet; a rerun appends nothing."""
    new = conversion_qualified(spark, base_dir, since)
    return append_unsent(spark, new, ledger_path, new.columns, distinct=True)


# Reference SQL (DuckDB).
_CHANGES_SQL = """
SELECT *, lag(status) OVER (PARTITION BY lead_id ORDER BY history_id) AS previous
FROM (SELECT DISTINCT history_id, history_date, lead_id, status FROM loan_status_history)
QUALIFY previous IS NULL OR status <> previous
"""
_LOGINS_SQL = """
SELECT lead_id, min(coalesce(audit, entity)) + INTERVAL 330 MINUTE AS logged_in_at
FROM (SELECT lead_id, loan_partner_id,
        min(list_min([h.history_date FOR h IN history
                      IF h.status = 'LOGGED_IN' AND h.history_date >= TIMESTAMP '2024-12-10'])) AS audit,
        min(list_min([e.logged_in_at FOR e IN entities])) AS entity
      FROM loan_applications GROUP BY lead_id, loan_partner_id)
GROUP BY lead_id HAVING min(coalesce(audit, entity)) IS NOT NULL
"""
LOAN_CHANGES_SQL = f"""
WITH ch AS ({_CHANGES_SQL}), last AS (
  SELECT lead_id, max(history_date) + INTERVAL 330 MINUTE AS at, list(status ORDER BY history_id DESC) AS s
  FROM ch GROUP BY lead_id),
calls AS (SELECT id, count(DISTINCT c.id) AS calls, count(DISTINCT c.id) FILTER (upper(c.status) = 'COMPLETED') AS ok
          FROM (SELECT id, unnest(calls) AS c FROM loan_leads) GROUP BY id)
SELECT l.id AS lead_id, coalesce(c.calls, 0) AS calls, coalesce(c.ok, 0) AS answered_calls, last.at AS last_change_at,
  CASE WHEN l.status = 'LOST' THEN last.s[2] END AS status_before_lost,
  (SELECT min(history_date) + INTERVAL 330 MINUTE FROM loan_status_history h
   WHERE h.lead_id = l.id AND h.is_repeated = 0 AND h.status = 'OPPORTUNITY') AS opportunity_at, g.logged_in_at
FROM loan_leads l LEFT JOIN last ON last.lead_id = l.id LEFT JOIN calls c ON c.id = l.id
LEFT JOIN ({_LOGINS_SQL}) g ON g.lead_id = l.id
"""
LOAN_STAGE_MART_SQL = f"""
WITH st AS (
  SELECT lead_id, min(history_date) FILTER (status = 'SANCTIONED') + INTERVAL 330 MINUTE AS sanctioned_at,
    min(history_date) FILTER (status = 'DISBURSED') + INTERVAL 330 MINUTE AS disbursed_at,
    min(history_date) FILTER (status = 'PF_CONFIRMED') + INTERVAL 330 MINUTE AS pf_confirmed_at
  FROM loan_status_history WHERE is_repeated = 0 GROUP BY lead_id),
form AS (SELECT lead_id, f.date_of_booking AS booking_date, f.partner_name AS booking_partner
         FROM (SELECT lead_id, unnest(booking_forms) AS f FROM loan_applications)
         QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY f.date_of_booking DESC NULLS LAST, f.id DESC) = 1)
SELECT l.id AS lead_id, g.logged_in_at::DATE AS logged_in_date, sanctioned_at::DATE AS sanctioned_date,
  disbursed_at::DATE AS disbursed_date, pf_confirmed_at::DATE AS pf_confirmed_date, g.logged_in_at, sanctioned_at,
  disbursed_at, pf_confirmed_at, booking_date, booking_partner
FROM loan_leads l LEFT JOIN st ON st.lead_id = l.id LEFT JOIN form ON form.lead_id = l.id
LEFT JOIN ({_LOGINS_SQL}) g ON g.lead_id = l.id
WHERE l.is_repeated = 0 AND l.agent_id IS NOT NULL
  AND coalesce(g.logged_in_at, sanctioned_at, disbursed_at, pf_confirmed_at, booking_date::TIMESTAMP) IS NOT NULL
"""
