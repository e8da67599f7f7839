"""Counsellor red-flag report: follow-up cadence, delayed tasks, idle leads, ageing.

All checks run on an explicit as-of date (the report day); "yesterday" is
as_of - 1 in local time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import labels as L
from leadflow.functions.timeutil import (date_lit, fractional_hours, is_saturday, is_sunday,
                                         local_date, local_time, ts_lit)
from leadflow.operators.lookups import staff_names
from leadflow.operators.ordering import first_per_key, time_block, with_previous
from leadflow.plans.lead_labels import TAG_DISQUALIFIED
from leadflow.plans.lead_state import last_qualifications, lead_state, lead_state_sql
from leadflow.sources.snapshots import publish_bundle
from leadflow.sources.tables import Tables

DEFAULT_AS_OF = "2026-01-01"
# Tasks created before this local time are out of the delayed-task check.
DELAYED_SINCE = "2025-03-01 18:30"
# An internal lead id excluded from the idle-lead check.
EXCLUDED_LEAD_ID = 392420
# Intakes of the opportunity counts.
OPPORTUNITY_INTAKES = ["Fall,2025", "Spring,2026"]

CLOSED_FOR_DELAY = ["LOST", "ENROLLED", "VISA RECEIVED"]
CLOSED_FOR_IDLE = ["LOST", "ENROLLED", "VISA RECEIVED", "QUALIFIED", "CREATED", "CONTACTED"]
CLOSED_FOR_AGEING = ["LOST", "ENROLLED", "DEPOSIT", "VISA APPLIED", "VISA RECEIVED"]
CADENCE_OK = "Tasks created properly"
FOLLOW_UP_DAYS = 5

AGEING_COLUMNS = {"invalid": L.INVALID_AGEING, "d0_11": "1. 0 to 11 days", "d12_30": "2. 12 to 30 days",
                  "d31_60": "3. 31 to 60 days", "d61_100": "4. 61 to 100 days", "over_100": L.AGEING_OVER}


def _counsellor_creators(t: Tables) -> DataFrame:
    s = staff_names(t.staff, t.branches)
    return s.where(F.col("is_counsellor") == 1).select(
        F.col("staff_id").alias("created_by_id"), F.col("staff_name").alias("created_by"),
        F.col("staff_branch").alias("branch_name"))


def working_dates(p) -> list:
    """preferred_1..5: w(i) = p + i unless a Sunday; preferred_k = first non-null of w(k-1)..w(4)."""
    w = [F.when(~is_sunday(F.date_add(p, i)), F.date_add(p, i)) for i in range(FOLLOW_UP_DAYS)]
    return [F.coalesce(*w[k:]) for k in range(FOLLOW_UP_DAYS)]


def sales_cadence_flags_of(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    leads = t.leads
    state = last_qualifications(t)
    dq = t.lead_tags.where(F.col("tag_id") == TAG_DISQUALIFIED).select("lead_id")
    slot = F.col("preferred_time_slot")
    parsed = F.when(slot != "", slot.try_cast("timestamp_ntz"))
    q = (leads.where(F.col("status") == "QUALIFIED")
         .select(F.col("id").alias("lead_id"), parsed.alias("_slot"))
         .join(dq, "lead_id", "left_anti")
         .join(state, "lead_id", "left")
         .select("lead_id",
                 F.coalesce(local_time("_slot"), F.col("last_qualified_at")).alias("_pref"),
                 F.when(F.col("_slot").isNotNull(), 1).otherwise(0).alias("has_preferred_time")))
    tags = t.lead_tags.select("lead_id", "tag_id").distinct()
    tasks = (t.tasks.select(F.col("id").alias("task_id"), "lead_id", "created_by_id", "is_complete",
                            local_time("created_at").alias("task_created_at"))
             .join(_counsellor_creators(t).drop("created_by"), "created_by_id")
             .join(q, "lead_id")
             .where(F.col("task_created_at") >= F.col("_pref"))
             .join(tags, "lead_id", "left"))
    p = F.to_date("_pref")
    prefs = working_dates(p)
    task_day = F.to_date("task_created_at")
    today = date_lit(as_of)
    flag = None
    for k, d in enumerate(prefs, start=1):
        cond = (d < today) & (task_day != d)
        label = f"Flagged: Task not created on preferred date {k}"
        flag = F.when(cond, label) if flag is None else flag.when(cond, label)
    return tasks.select(
        "task_id", "tag_id", "lead_id", "created_by_id", "branch_name", "is_complete", "task_created_at",
        p.alias("preferred_date"), "has_preferred_time",
        *[d.alias(f"preferred_{k}") for k, d in enumerate(prefs, start=1)],
        flag.otherwise(CADENCE_OK).alias("calls_made"))


def sales_cadence_flags(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tasks on qualified leads, flagged when a follow-up day had no task."""
    return sales_cadence_flags_of(Tables(spark, base_dir), as_of)


def delayed_tasks_of(t: Tables, as_of=DEFAULT_AS_OF, since: str = DELAYED_SINCE, more: tuple[str, ...] = ()) -> DataFrame:
    """The delayed tasks, with `more` columns of theirs."""
    state = lead_state(t).select("lead_id", "cur_status").join(last_qualifications(t), "lead_id")
    remind_date = local_date("remind_at")
    hours = fractional_hours("remind_at", "updated_at")
    x = (t.tasks.where((F.col("is_deleted") == 0) & (F.col("created_by_system") == 0)
                       & (local_time("created_at") >= ts_lit(since))
                       & (remind_date == F.date_sub(date_lit(as_of), 1)))
         .join(_counsellor_creators(t), "created_by_id")
         .join(state, "lead_id")
         .where((remind_date >= F.to_date("last_qualified_at")) & ~F.col("cur_status").isin(*CLOSED_FOR_DELAY)))
    on_time = F.when(is_saturday(remind_date), hours <= 48).otherwise(hours <= 24)
    return x.where(~on_time).select(
        F.col("id").alias("task_id"), "lead_id", "created_by_id", "created_by", "branch_name",
        remind_date.alias("remind_date"), hours.alias("hours"), "cur_status", *more)


def delayed_tasks(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                  since: str = DELAYED_SINCE) -> DataFrame:
    """Counsellor tasks due yesterday on open qualified leads and not completed in time."""
    return delayed_tasks_of(Tables(spark, base_dir), as_of, since)


def no_active_tasks_of(t: Tables, excluded_lead_id: int = EXCLUDED_LEAD_ID) -> DataFrame:
    state = lead_state(t).where(F.col("qualified_at").isNotNull()
                                & ~F.col("cur_status").isin(*CLOSED_FOR_IDLE)
                                & (F.col("lead_id") != excluded_lead_id))
    owners = t.leads.select(F.col("id").alias("lead_id"), F.col("counsellor_id").alias("created_by_id"))
    counted = t.tasks.where(F.col("is_deleted") == 0).join(owners, ["lead_id", "created_by_id"])
    per_lead = counted.groupBy("lead_id", "created_by_id").agg(
        F.count("id").alias("tasks"), F.sum("is_complete").cast("bigint").alias("completed"))
    return (per_lead.join(state.select("lead_id", "cur_status"), "lead_id")
            .withColumn("active", F.col("tasks") - F.col("completed"))
            .where(F.col("active") == 0)
            .select("lead_id", F.col("created_by_id").alias("counsellor_id"), "cur_status",
                    "tasks", "completed", "active"))


def no_active_tasks(spark: SparkSession, base_dir: str, excluded_lead_id: int = EXCLUDED_LEAD_ID) -> DataFrame:
    """Open qualified leads whose counsellor has no incomplete task left."""
    return no_active_tasks_of(Tables(spark, base_dir), excluded_lead_id)


def ageing_leads_of(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    state = lead_state(t).where(F.col("qualified_at").isNotNull() & ~F.col("cur_status").isin(*CLOSED_FOR_AGEING))
    staff = staff_names(t.staff, t.branches).where(F.col("is_active") == 1).select(
        F.col("staff_id").alias("counsellor_id"), F.col("staff_name").alias("counsellor_name"),
        F.col("staff_branch").alias("branch_name"))
    leads = t.leads.where(F.col("is_repeated") == 0).select(F.col("id").alias("lead_id"), "counsellor_id", "intake")
    x = leads.join(staff, "counsellor_id").join(state, "lead_id")
    days = F.date_diff(date_lit(as_of), F.to_date("cur_status_at")).cast("int")
    return (x.select("lead_id", "counsellor_name", "branch_name", "cur_status",
                     L.intake_term_year("intake").alias("intake_term"), days.alias("ageing_days"))
            .select("*", L.ageing_bucket("ageing_days").alias("ageing_bucket"),
                    L.ageing_bucket_ql("ageing_days").alias("ageing_bucket_ql")))


def ageing_leads(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open qualified first-time leads of active counsellors with ageing since the last status change."""
    return ageing_leads_of(Tables(spark, base_dir), as_of)


def ageing_pivot(ageing: DataFrame, by: str) -> DataFrame:
    """Distinct PROCESSING leads per `by` and ageing bucket, one zero-filled column per bucket."""
    rows = ageing.where((F.col("cur_status") == "PROCESSING") & F.col(by).isNotNull())
    return rows.groupBy(by).agg(*[
        F.count_distinct(F.when(F.col("ageing_bucket") == label, F.col("lead_id"))).alias(name)
        for name, label in AGEING_COLUMNS.items()])


def ageing_branch_pivot(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per branch, PROCESSING leads in each ageing bucket."""
    return ageing_pivot(ageing_leads(spark, base_dir, as_of), "branch_name")


def ageing_counsellor_pivot(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per counsellor name, PROCESSING leads in each ageing bucket."""
    return ageing_pivot(ageing_leads(spark, base_dir, as_of), "counsellor_name")


def flagged_rows(t: Tables, as_of=DEFAULT_AS_OF, since=DELAYED_SINCE, excluded_lead_id=EXCLUDED_LEAD_ID,
                 intakes=tuple(OPPORTUNITY_INTAKES)) -> DataFrame:
    """Long table (report, branch_name, person, lead_id, task_created_at, task_id) of every red-flag check.

    The task is the one that was flagged; checks of whole leads have none.
    """
    no_task = [F.lit(None).cast("timestamp_ntz").alias("task_created_at"), F.lit(None).cast("bigint").alias("task_id")]
    names = staff_names(t.staff, t.branches)
    cad = (sales_cadence_flags_of(t, as_of).where(F.col("calls_made") != CADENCE_OK)
           .join(names.select(F.col("staff_id").alias("created_by_id"), "staff_name"), "created_by_id", "left")
           .select(F.lit("sales_cadence").alias("report"), "branch_name",
                   F.col("staff_name").alias("person"), "lead_id", "task_created_at", "task_id"))
    delayed = delayed_tasks_of(t, as_of, since, more=("created_at",)).select(
        F.lit("delayed_tasks").alias("report"), "branch_name", F.col("created_by").alias("person"), "lead_id",
        local_time("created_at").alias("task_created_at"), "task_id")
    lead_branch = t.leads.select(F.col("id").alias("lead_id"), F.col("branch_id").alias("_lb"))
    branches = F.broadcast(t.branches.select(F.col("id").alias("_lb"), F.col("name").alias("_lead_branch")))
    idle = (no_active_tasks_of(t, excluded_lead_id)
            .join(names.select(F.col("staff_id").alias("counsellor_id"), "staff_name", "staff_branch"),
                  "counsellor_id", "left")
            .join(lead_branch, "lead_id", "left").join(branches, "_lb", "left")
            .select(F.lit("no_active_tasks").alias("report"),
                    F.coalesce("staff_branch", "_lead_branch").alias("branch_name"),
                    F.col("staff_name").alias("person"), "lead_id", *no_task))
    opp = (ageing_leads_of(t, as_of)
           .where((F.col("cur_status") == "OPPORTUNITY") & F.col("intake_term").isin(*intakes))
           .select(F.lit("opportunity").alias("report"), "branch_name",
                   F.col("counsellor_name").alias("person"), "lead_id", *no_task))
    return reduce(DataFrame.unionByName, [cad, delayed, idle, opp])


def red_flag_counts_of(flagged: DataFrame) -> DataFrame:
    """Distinct flagged leads per (report, branch) and per (report, branch, person), in one pass.

    Each flagged row is expanded to the keys of both grains and one distinct
    count runs over them, so the checks behind `flagged` are computed once.
    The distinct count shuffles on (keys, lead) first, so a busy branch is
    still spread over tasks. Opportunity leads are counted per person without
    a branch.
    """
    branch_key = F.when(F.col("branch_name").isNotNull(), F.struct(
        F.lit("branch").alias("grain"), F.col("branch_name").alias("branch_name"),
        F.lit(None).cast("string").alias("person")))
    person_branch = F.when(F.col("report") != "opportunity", F.col("branch_name"))
    person_key = F.when(F.col("person").isNotNull()
                        & (person_branch.isNotNull() | (F.col("report") == "opportunity")), F.struct(
        F.lit("person").alias("grain"), person_branch.alias("branch_name"),
        F.col("person").cast("string").alias("person")))
    keys = F.filter(F.array(branch_key, person_key), lambda k: k.isNotNull())
    x = flagged.select("report", "lead_id", F.explode(keys).alias("_k")).select("report", "lead_id", "_k.*")
    return (x.groupBy("report", "grain", "branch_name", "person")
            .agg(F.count_distinct("lead_id").alias("lead_count"))
            .select("report", "grain", "branch_name", "person", "lead_count"))


def red_flag_counts(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct flagged leads per branch and per branch and person for the four checks."""
    return red_flag_counts_of(flagged_rows(Tables(spark, base_dir), as_of))


def red_flag_lead_lists_of(t: Tables, flagged: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per check, each flagged lead once with the person and branch to ask; all PROCESSING leads as a list of their own.

    If several tasks flag a lead, the one created first names both.
    """
    first = first_per_key(flagged, ["report", "lead_id"], [F.col("task_created_at"), F.col("task_id")])
    processing = ageing_leads_of(t, as_of).where(F.col("cur_status") == "PROCESSING").select(
        F.lit("processing").alias("report"), "lead_id", F.col("counsellor_name").alias("person"), "branch_name")
    qualified = lead_state(t).select("lead_id", F.to_date("qualified_at").alias("_qualified"))
    rows = first.select("report", "lead_id", "person", "branch_name").unionByName(processing)
    dated = F.col("report").isin("processing", "opportunity")
    return rows.join(qualified, "lead_id", "left").select(
        "report", "lead_id", "person", "branch_name", F.when(dated, F.col("_qualified")).alias("qualified_date"))


def red_flag_lead_lists(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The leads behind the red-flag counts, once per check."""
    t = Tables(spark, base_dir)
    return red_flag_lead_lists_of(t, flagged_rows(t, as_of), as_of)


def red_flag_bundle(t: Tables, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The daily report's named tables."""
    ageing = ageing_leads_of(t, as_of)
    flagged = flagged_rows(t, as_of)
    return {
        "sales_cadence": sales_cadence_flags_of(t, as_of),
        "delayed_tasks": delayed_tasks_of(t, as_of),
        "no_active_tasks": no_active_tasks_of(t),
        "ageing_leads": ageing,
        "ageing_branch_pivot": ageing_pivot(ageing, "branch_name"),
        "ageing_counsellor_pivot": ageing_pivot(ageing, "counsellor_name"),
        "red_flag_counts": red_flag_counts_of(flagged),
        "red_flag_lead_lists": red_flag_lead_lists_of(t, flagged, as_of),
    }


def counsellor_red_flag_report(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per branch digest of the daily red-flag report: flagged leads per check, ageing of PROCESSING leads."""
    t = Tables(spark, base_dir)
    counts = red_flag_counts_of(flagged_rows(t, as_of)).where(F.col("grain") == "branch")
    wide = counts.groupBy("branch_name").agg(*[
        F.coalesce(F.max(F.when(F.col("report") == r, F.col("lead_count"))), F.lit(0)).alias(f"{r}_leads")
        for r in ("sales_cadence", "delayed_tasks", "no_active_tasks", "opportunity")])
    ageing = ageing_pivot(ageing_leads_of(t, as_of), "branch_name")
    out = wide.join(ageing, "branch_name", "full")
    return out.na.fill(0).select(F.lit(str(as_of)).cast("date").alias("report_date"), *out.columns)


def publish_red_flag_report(spark: SparkSession, base_dir: str, out_root: str,
                            as_of: str = DEFAULT_AS_OF) -> list[str]:
    """Write every table of the daily report and show them together; `snapshots.read_bundle` reads them."""
    return publish_bundle(spark, red_flag_bundle(Tables(spark, base_dir), as_of), out_root)


def previous_task_time_of(t: Tables) -> DataFrame:
    names = staff_names(t.staff).select(F.col("staff_id").alias("created_by_id"),
                                        F.col("staff_name").alias("creator_name"))
    tasks = t.tasks.select(F.col("id").alias("task_id"), "lead_id", "created_by_id", "created_at") \
        .join(names, "created_by_id", "left")
    x = with_previous(tasks, ["lead_id", "creator_name"], ["created_at", "task_id"], ["created_at"],
                      block=time_block("created_at"), null_safe_keys=True)
    return x.select("task_id", "lead_id", "creator_name", "created_at",
                    local_time("prev_created_at").alias("previous_created_at"))


def previous_task_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each task, the local creation time of the previous task on the lead by the same creator name."""
    return previous_task_time_of(Tables(spark, base_dir))


# Reference SQL (DuckDB), with the default as_of and parameters.
def _state() -> str:
    from leadflow.plans.lead_state import lead_state_sql
    return lead_state_sql()


def _cadence_sql() -> str:
    flags = "\n".join(
        f"    WHEN p{k} < DATE '{DEFAULT_AS_OF}' AND CAST(task_created_at AS DATE) <> p{k} "
        f"THEN 'Flagged: Task not created on preferred date {k}'" for k in range(1, 6))
    return f"""
WITH st AS ({_state()}),
q AS (
  SELECT l.id AS lead_id,
    CASE WHEN l.preferred_time_slot <> '' AND TRY_CAST(l.preferred_time_slot AS TIMESTAMP) IS NOT NULL
         THEN TRY_CAST(l.preferred_time_slot AS TIMESTAMP) + INTERVAL 330 MINUTE ELSE st.last_qualified_at END AS pref,
    CASE WHEN l.preferred_time_slot <> '' AND TRY_CAST(l.preferred_time_slot AS TIMESTAMP) IS NOT NULL
         THEN 1 ELSE 0 END AS has_preferred_time
  FROM leads l LEFT JOIN st ON st.lead_id = l.id
  WHERE l.status = 'QUALIFIED' AND l.id NOT IN (SELECT lead_id FROM lead_tags WHERE tag_id = 311)),
base AS (
  SELECT t.id AS task_id, tg.tag_id, t.lead_id, t.created_by_id, b.name AS branch_name, t.is_complete,
    t.created_at + INTERVAL 330 MINUTE AS task_created_at, CAST(q.pref AS DATE) AS p, q.has_preferred_time
  FROM tasks t
  JOIN staff s ON s.id = t.created_by_id AND s.is_counsellor = 1
  LEFT JOIN branches b ON b.id = s.branch_id
  JOIN q ON q.lead_id = t.lead_id
  LEFT JOIN (SELECT DISTINCT lead_id, tag_id FROM lead_tags) tg ON tg.lead_id = t.lead_id
  WHERE t.created_at + INTERVAL 330 MINUTE >= q.pref),
w AS (
  SELECT *,
    CASE WHEN dayofweek(p) <> 0 THEN p END AS w0, CASE WHEN dayofweek(p + 1) <> 0 THEN p + 1 END AS w1,
    CASE WHEN dayofweek(p + 2) <> 0 THEN p + 2 END AS w2, CASE WHEN dayofweek(p + 3) <> 0 THEN p + 3 END AS w3,
    CASE WHEN dayofweek(p + 4) <> 0 THEN p + 4 END AS w4
  FROM base),
pr AS (SELECT *, coalesce(w0, w1, w2, w3, w4) AS p1, coalesce(w1, w2, w3, w4) AS p2, coalesce(w2, w3, w4) AS p3,
              coalesce(w3, w4) AS p4, w4 AS p5 FROM w)
SELECT task_id, tag_id, lead_id, created_by_id, branch_name, is_complete, task_created_at, p AS preferred_date,
  has_preferred_time, p1 AS preferred_1, p2 AS preferred_2, p3 AS preferred_3, p4 AS preferred_4, p5 AS preferred_5,
  CASE
{flags}
    ELSE 'Tasks created properly' END AS calls_made
FROM pr
"""


SALES_CADENCE_FLAGS_SQL = _cadence_sql()

DELAYED_TASKS_SQL = f"""
WITH st AS ({_state()}),
x AS (
  SELECT t.id AS task_id, t.lead_id, t.created_by_id, s.first_name || ' ' || s.last_name AS created_by,
    b.name AS branch_name, CAST(t.remind_at + INTERVAL 330 MINUTE AS DATE) AS remind_date,
    date_diff('microsecond', t.remind_at, t.updated_at) / 3600000000.0 AS hours, st.cur_status,
    st.last_qualified_at
  FROM tasks t
  JOIN staff s ON s.id = t.created_by_id AND s.is_counsellor = 1
  LEFT JOIN branches b ON b.id = s.branch_id
  JOIN st ON st.lead_id = t.lead_id
  WHERE t.is_deleted = 0 AND t.created_by_system = 0
    AND t.created_at + INTERVAL 330 MINUTE >= TIMESTAMP '{DELAYED_SINCE}')
SELECT task_id, lead_id, created_by_id, created_by, branch_name, remind_date, hours, cur_status
FROM x
WHERE remind_date = DATE '{DEFAULT_AS_OF}' - 1
  AND remind_date >= CAST(last_qualified_at AS DATE)
  AND cur_status NOT IN ('LOST', 'ENROLLED', 'VISA RECEIVED')
  AND NOT (CASE WHEN dayofweek(remind_date) = 6 THEN hours <= 48 ELSE hours <= 24 END)
"""

NO_ACTIVE_TASKS_SQL = f"""
WITH st AS ({_state()})
SELECT t.lead_id, l.counsellor_id, st.cur_status, count(*) AS tasks, CAST(sum(t.is_complete) AS BIGINT) AS completed,
  count(*) - sum(t.is_complete) AS active
FROM tasks t JOIN leads l ON l.id = t.lead_id AND t.created_by_id = l.counsellor_id
JOIN st ON st.lead_id = t.lead_id
WHERE t.is_deleted = 0
  AND st.cur_status NOT IN ('LOST', 'ENROLLED', 'VISA RECEIVED', 'QUALIFIED', 'CREATED', 'CONTACTED')
  AND st.qualified_at IS NOT NULL AND t.lead_id <> {EXCLUDED_LEAD_ID}
GROUP BY t.lead_id, l.counsellor_id, st.cur_status
HAVING count(*) - sum(t.is_complete) = 0
"""

AGEING_LEADS_SQL = f"""
WITH st AS ({_state()}),
x AS (
  SELECT l.id AS lead_id, s.first_name || ' ' || s.last_name AS counsellor_name, b.name AS branch_name,
    st.cur_status,
    CASE WHEN month(l.intake) <= 6 THEN 'Spring' ELSE 'Fall' END || ',' || strftime(l.intake, '%Y') AS intake_term,
    CAST(DATE '{DEFAULT_AS_OF}' - CAST(st.cur_status_at AS DATE) AS INT) AS ageing_days
  FROM leads l JOIN staff s ON s.id = l.counsellor_id AND s.is_active = 1
  LEFT JOIN branches b ON b.id = s.branch_id
  JOIN st ON st.lead_id = l.id
  WHERE l.is_repeated = 0 AND st.qualified_at IS NOT NULL
    AND st.cur_status NOT IN ('LOST', 'ENROLLED', 'DEPOSIT', 'VISA APPLIED', 'VISA RECEIVED'))
SELECT *,
  CASE WHEN ageing_days < 0 THEN 'Invalid Ageing' WHEN ageing_days BETWEEN 0 AND 11 THEN '1. 0 to 11 days'
       WHEN ageing_days BETWEEN 12 AND 30 THEN '2. 12 to 30 days' WHEN ageing_days BETWEEN 31 AND 60 THEN '3. 31 to 60 days'
       WHEN ageing_days BETWEEN 61 AND 100 THEN '4. 61 to 100 days' ELSE '5. > 100 days' END AS ageing_bucket,
  CASE WHEN ageing_days < 0 THEN 'Invalid Ageing' WHEN ageing_days BETWEEN 0 AND 1 THEN '1. 0 to 1 days'
       WHEN ageing_days BETWEEN 2 AND 3 THEN '2. 2 to 3 days' ELSE '3. > 3 days' END AS ageing_bucket_ql
FROM x
"""


def _pivot_sql(by: str) -> str:
    cols = ",\n  ".join(f"count(DISTINCT lead_id) FILTER (WHERE ageing_bucket = '{label}') AS {name}"
                        for name, label in AGEING_COLUMNS.items())
    return f"""
WITH a AS ({AGEING_LEADS_SQL})
SELECT {by},
  {cols}
FROM a WHERE cur_status = 'PROCESSING' AND {by} IS NOT NULL GROUP BY {by}
"""


AGEING_BRANCH_PIVOT_SQL = _pivot_sql("branch_name")
AGEING_COUNSELLOR_PIVOT_SQL = _pivot_sql("counsellor_name")

RED_FLAG_COUNTS_SQL = f"""
WITH f AS (
  SELECT 'sales_cadence' AS report, c.branch_name, s.first_name || ' ' || s.last_name AS person, c.lead_id
  FROM ({SALES_CADENCE_FLAGS_SQL}) c LEFT JOIN staff s ON s.id = c.created_by_id
  WHERE c.calls_made <> 'Tasks created properly'
  UNION ALL
  SELECT 'delayed_tasks', branch_name, created_by, lead_id FROM ({DELAYED_TASKS_SQL})
  UNION ALL
  SELECT 'no_active_tasks', coalesce(sb.name, lb.name), s.first_name || ' ' || s.last_name, n.lead_id
  FROM ({NO_ACTIVE_TASKS_SQL}) n LEFT JOIN staff s ON s.id = n.counsellor_id
  LEFT JOIN branches sb ON sb.id = s.branch_id
  LEFT JOIN leads l ON l.id = n.lead_id LEFT JOIN branches lb ON lb.id = l.branch_id
  UNION ALL
  SELECT 'opportunity', branch_name, counsellor_name, lead_id FROM ({AGEING_LEADS_SQL})
  WHERE cur_status = 'OPPORTUNITY' AND intake_term IN ('Fall,2025', 'Spring,2026'))
SELECT report, 'branch' AS grain, branch_name, CAST(NULL AS VARCHAR) AS person, count(DISTINCT lead_id) AS lead_count
FROM f WHERE branch_name IS NOT NULL GROUP BY report, branch_name
UNION ALL
SELECT report, 'person', branch_name, person, count(DISTINCT lead_id)
FROM f WHERE report <> 'opportunity' AND branch_name IS NOT NULL AND person IS NOT NULL
GROUP BY report, branch_name, person
UNION ALL
SELECT report, 'person', NULL, person, count(DISTINCT lead_id)
FROM f WHERE report = 'opportunity' AND person IS NOT NULL GROUP BY report, person
"""

PREVIOUS_TASK_TIME_SQL = """
WITH t AS (
  SELECT t.id AS task_id, t.lead_id, s.first_name || ' ' || s.last_name AS creator_name, t.created_at
  FROM tasks t LEFT JOIN staff s ON s.id = t.created_by_id)
SELECT task_id, lead_id, creator_name, created_at,
  lag(created_at) OVER (PARTITION BY lead_id, creator_name ORDER BY created_at, task_id) + INTERVAL 330 MINUTE
    AS previous_created_at
FROM t
"""

RED_FLAG_LEAD_LISTS_SQL = f"""
WITH a AS ({AGEING_LEADS_SQL}), q AS ({lead_state_sql()}),
f AS (
  SELECT 'sales_cadence' AS report, c.lead_id, s.first_name || ' ' || s.last_name AS person, c.branch_name, c.task_id
  FROM ({SALES_CADENCE_FLAGS_SQL}) c LEFT JOIN staff s ON s.id = c.created_by_id
  WHERE c.calls_made <> 'Tasks created properly'
  UNION ALL
  SELECT 'delayed_tasks', lead_id, created_by, branch_name, task_id FROM ({DELAYED_TASKS_SQL})
  UNION ALL
  SELECT 'no_active_tasks', n.lead_id, s.first_name || ' ' || s.last_name, coalesce(sb.name, lb.name), NULL
  FROM ({NO_ACTIVE_TASKS_SQL}) n LEFT JOIN staff s ON s.id = n.counsellor_id
  LEFT JOIN branches sb ON sb.id = s.branch_id
  LEFT JOIN leads l ON l.id = n.lead_id LEFT JOIN branches lb ON lb.id = l.branch_id
  UNION ALL
  SELECT CASE cur_status WHEN 'PROCESSING' THEN 'processing' ELSE 'opportunity' END, lead_id, counsellor_name,
    branch_name, NULL
  FROM a WHERE cur_status = 'PROCESSING'
    OR (cur_status = 'OPPORTUNITY' AND intake_term IN ('Fall,2025', 'Spring,2026')))
SELECT f.report, f.lead_id, f.person, f.branch_name,
  CASE WHEN f.report IN ('processing', 'opportunity') THEN CAST(q.qualified_at AS DATE) END AS qualified_date
FROM f LEFT JOIN tasks t ON t.id = f.task_id LEFT JOIN q ON q.lead_id = f.lead_id
QUALIFY row_number() OVER (PARTITION BY f.report, f.lead_id ORDER BY t.created_at, t.id) = 1
"""
