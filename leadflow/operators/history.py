"""Status-audit operators: real changes, milestones, sales cycles, final status.

The audit (`status_history`) is append-only: one row per recorded status,
rows that repeat the previous status, exact copies (same history_id) and
late rows whose date is earlier than rows with lower ids. Order within a
lead is by history_id; dates are only read, never used to order changes,
except where a rule says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.sqltext import in_list
from leadflow.functions.timeutil import local_time, local_time_sql
from leadflow.operators.ordering import DEFAULT_BLOCK_WIDTH, id_block, top_n, with_previous

# Funnel milestones of the counselling audit: output column -> statuses.
STATUS_MILESTONES = {
    "contacted_at": ["CONTACTED"],
    "opportunity_at": ["OPPORTUNITY"],
    "qualified_at": ["QUALIFIED", "COUNSELLOR CONTACTED", "PROCESSING"],
    "counsellor_contacted_at": ["COUNSELLOR CONTACTED"],
    "processing_at": ["PROCESSING"],
    "important_at": ["IMPORTANT"],
    "aip_at": ["ADMISSION IN PROCESS"],
    "offer_at": ["OFFER"],
    "deposit_at": ["DEPOSIT"],
    "visa_applied_at": ["VISA APPLIED"],
    "visa_in_process_at": ["VISA APPLICATION IN PROCESS"],
    "visa_received_at": ["VISA RECEIVED"],
    "enrolled_at": ["ENROLLED"],
    "lost_at": ["LOST"],
}
# The cycle form adds CREATED in front.
CYCLE_MILESTONES = {"created_at": ["CREATED"], **STATUS_MILESTONES}

CYCLE_START = "CREATED"
LOST = "LOST"


def dedupe_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per key when rows equal in `key` are exact copies.

    Planned as a hash aggregate with a map-side partial step, so a key with
    many copies is collapsed before the shuffle.
    """
    return df.dropDuplicates([key])


def first_times(sets: dict[str, list[str]], where: str = "true") -> list[Column]:
    """Aggregates: the earliest local time of a row whose status is in each set, of the rows that meet `where`."""
    return [F.expr(f"min(CASE WHEN status IN ({in_list(vals)}) AND {where} THEN {local_time_sql('history_date')} END)")
            .alias(name) for name, vals in sets.items()]


def status_milestones(history: DataFrame, sets: dict[str, list[str]] = STATUS_MILESTONES) -> DataFrame:
    """First local time of each milestone over first-time (is_repeated = 0) rows."""
    return history.where(F.col("is_repeated") == 0).groupBy("lead_id").agg(*first_times(sets))


def with_previous_status(history: DataFrame, *more: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Audit rows without copies, each with the status of the lead's row before it by history_id.

    Output: history_id, lead_id, history_date, status, the columns `more`, previous_status.
    """
    columns = ["history_id", "lead_id", "history_date", "status", *more]
    rows = dedupe_copies(history.select(*columns), "history_id")
    return with_previous(rows, ["lead_id"], ["history_id"], ["status"], block=id_block("history_id", block_width)).select(
        *columns, F.col("prev_status").alias("previous_status"))


def real_changes(rows: DataFrame) -> DataFrame:
    """The rows of `with_previous_status` whose status differs from the previous one (first rows kept)."""
    return rows.where("previous_status IS NULL OR status <> previous_status").select(
        "history_id", "lead_id", "history_date", "status", "previous_status")


def status_transitions(history: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Real status changes of an audit: history_id, lead_id, history_date, status, previous_status."""
    return real_changes(with_previous_status(history, block_width=block_width))


def cycle_bounds(transitions: DataFrame) -> DataFrame:
    """Per lead with a cycle start: cycles, first/second start (by id), last start (by date)."""
    starts = transitions.where(F.col("status") == CYCLE_START)
    summary = starts.groupBy("lead_id").agg(
        F.count("history_id").alias("cycles"),
        F.max("history_date").alias("last_start"))
    first_two = (top_n(starts, ["lead_id"], [F.col("history_id")], 2)
                 .groupBy("lead_id")
                 .agg(F.max(F.when(F.col("rn") == 1, F.col("history_date"))).alias("first_start"),
                      F.max(F.when(F.col("rn") == 2, F.col("history_date"))).alias("second_start")))
    return (summary.join(first_two, "lead_id")
            .select("lead_id", "cycles", "first_start", "second_start", "last_start"))


def _cycle_aggregates(sets: dict[str, list[str]]) -> list[Column]:
    """first_* and last_* times of rows that are joined with the bounds of their lead's cycles."""
    cycles = {"first": "history_date >= first_start AND history_date < second_start",
              "last": "history_date >= last_start"}
    found = {cycle: first_times({f"{cycle}_{name.removesuffix('_at')}_at": vals for name, vals in sets.items()}, where)
             for cycle, where in cycles.items()}
    return [column for pair in zip(found["first"], found["last"], strict=True) for column in pair]


def _with_bounds(rows: DataFrame, bounds: DataFrame, block_width: int) -> DataFrame:
    """Rows with the cycle bounds of their lead.

    The bounds are first carried to each block of the lead's history, and rows meet them there. So a lead with a
    large share of the audit is spread over as many tasks as it has blocks.
    """
    rows = rows.withColumn("_block", id_block("history_id", block_width))
    carried = rows.select("lead_id", "_block").distinct().join(
        bounds.select("lead_id", "first_start", "second_start", "last_start"), "lead_id")
    return rows.join(carried, ["lead_id", "_block"], "left")


def cycle_milestones(history: DataFrame, bounds: DataFrame, sets: dict[str, list[str]] = CYCLE_MILESTONES,
                     block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Milestones inside the first cycle [s1, s2) and the last cycle [sl, inf).

    A lead with a single cycle has an empty first cycle (all first_* NULL).
    Every lead of the audit gets a row.
    """
    rows = _with_bounds(history.select("history_id", "lead_id", "history_date", "status"), bounds, block_width)
    return rows.groupBy("lead_id").agg(*_cycle_aggregates(sets))


_FINAL_AGGREGATES = {
    "cur_status": "max_by(status, history_id)",
    "_last": "max(history_date)",
    "_before": f"max(CASE WHEN status <> '{LOST}' THEN status END)",
    "_before_at": f"max(CASE WHEN status <> '{LOST}' THEN history_date END)",
}
_FINAL_COLUMNS = [
    "cur_status", f"{local_time_sql('_last')} AS cur_status_at",
    f"CASE WHEN cur_status = '{LOST}' THEN _before END AS status_before_lost",
    f"CASE WHEN cur_status = '{LOST}' THEN {local_time_sql('_before_at')} END AS status_before_lost_at"]


def _final_aggregates() -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in _FINAL_AGGREGATES.items()]


def final_status_summary(history: DataFrame) -> DataFrame:
    """Current status (highest history_id), last change time, status before a final LOST.

    status_before_lost is the alphabetically greatest non-LOST status of the
    lead and its time the latest non-LOST row's; both only when now LOST.
    """
    return history.groupBy("lead_id").agg(*_final_aggregates()).selectExpr("lead_id", *_FINAL_COLUMNS)


def status_and_milestones(history: DataFrame, sets: dict[str, list[str]]) -> DataFrame:
    """`final_status_summary` and `status_milestones` in one aggregation, which needs no order among the rows."""
    return history.groupBy("lead_id").agg(*first_times(sets, "is_repeated = 0"), *_final_aggregates()).selectExpr(
        "lead_id", *sets, *_FINAL_COLUMNS)


def last_status_change(transitions: DataFrame) -> DataFrame:
    """Local time and status of the latest real change (ties on date: highest id)."""
    return transitions.groupBy("lead_id").agg(
        local_time(F.max("history_date")).alias("last_change_at"),
        F.max_by("status", F.struct("history_date", "history_id")).alias("last_change_status"))


def lead_history(rows: DataFrame, milestones: dict[str, list[str]] = STATUS_MILESTONES,
                 cycles: dict[str, list[str]] = CYCLE_MILESTONES,
                 any_time: dict[str, list[str]] | None = None, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Everything the marts and reports keep of a lead's audit, in one aggregation.

    `rows` come from `with_previous_status` with is_repeated. The result joins, per lead, `status_milestones`,
    `cycle_milestones`, `final_status_summary` and `last_status_change`, and the first local time of the
    `any_time` sets over all rows, repeated leads included.
    """
    changed = "(previous_status IS NULL OR status <> previous_status)"
    summary = _with_bounds(rows, cycle_bounds(real_changes(rows)), block_width).groupBy("lead_id").agg(
        *first_times(milestones, "is_repeated = 0"), *_cycle_aggregates(cycles), *first_times(any_time or {}),
        *_final_aggregates(),
        F.expr(f"max(CASE WHEN {changed} THEN {local_time_sql('history_date')} END)").alias("last_change_at"),
        F.expr(f"max_by(status, CASE WHEN {changed} THEN struct(history_date, history_id) END)")
        .alias("last_change_status"))
    hidden = {*_FINAL_AGGREGATES}
    return summary.selectExpr(*[c for c in summary.columns if c not in hidden], *_FINAL_COLUMNS)


def status_before_lost_distinct(history: DataFrame, transitions: DataFrame) -> DataFrame:
    """For leads now LOST: status of the rank-2 change by date (equal dates share a rank)."""
    current = history.groupBy("lead_id").agg(F.max_by("status", "history_id").alias("cur"))
    lost = current.where(F.col("cur") == LOST).select("lead_id")
    changes = transitions.join(lost, "lead_id", "left_semi")
    w = Window.partitionBy("lead_id").orderBy(F.col("history_date").desc())
    ranked = changes.withColumn("rk", F.rank().over(w)).where(F.col("rk") <= 2)
    second = (ranked.where(F.col("rk") == 2).groupBy("lead_id")
              .agg(F.max("status").alias("status_before_lost"),
                   local_time(F.max("history_date")).alias("status_before_lost_at")))
    return lost.join(second, "lead_id", "left")
