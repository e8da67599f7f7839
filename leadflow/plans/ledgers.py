"""Sheet ledgers: refund requests to send, refund status back-fill, contract reminders due.

Each job compares a sheet-shaped table (all-text cells, as a form or tracker
sheet exports them) against a ledger of what was already handled. The
comparison is a left anti join with NULL equal to NULL on the columns both
sides have, so it is a shuffle on the match columns and never collects a
sheet. The `send_*` functions append the selected rows to the ledger, so a
second run with the same input appends nothing. Filled refund statuses are
stored by rewriting only the parts of the table that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.timeutil import date_lit
from leadflow.operators.ledger import append_unsent, append_unsent_of_day
from leadflow.operators.ledger import refund_backfill as backfill_refunds
from leadflow.operators.matching import unsent
from leadflow.sources import snapshots
from leadflow.sources.sheets import with_dates

DEFAULT_AS_OF = "2026-01-01"

# Columns of the refund request form that identify a request in the refund
# ledger (sheet headers, in form order); only those present on both sides are used.
REFUND_MATCH_COLUMNS = ["Lead Link", "Payment Date", "Agent Name", "Refund Reason",
                        "Explain The Scenario In Detail", "Email address", "Platform Fee Transaction ID",
                        "Deposit Transaction ID", "Platform Fee Amount", "Deposit Amount"]

# Columns of the contract sheet, all text; the last three hold dates. The ledger has them as dates, and the day of
# each reminder.
REMINDER_DATES = ["renewal_date", "first_reminder", "second_reminder"]
REMINDER_COLUMNS = ["party", *REMINDER_DATES]
REMINDED_ON = "reminded_on"

# Columns that tell requests apart when the stored requests are laid out in parts.
REQUEST_KEY = ["Platform Fee Transaction ID", "Deposit Transaction ID"]

# Refund request columns filled from payments: name -> (transaction id, status, date).
REFUND_STATUS_COLUMNS = {
    "platform_fee": ("Platform Fee Transaction ID", "PF Refund Status", "PF Refund Date"),
    "deposit": ("Deposit Transaction ID", "Deposit Refund Status", "Deposit Refund Date"),
}


def refund_requests_unsent_of(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Refund request rows not yet in the refund ledger (NULL equal to NULL), in the form's columns.

    Repeated form rows that are not in the ledger are all kept, as the form holds them.
    """
    return unsent(requests, ledger, REFUND_MATCH_COLUMNS).select(*requests.columns)


def reminders_due(contracts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Contracts, with their dates as dates, whose first or second reminder falls on `as_of`."""
    day = date_lit(as_of)
    return with_dates(contracts.select(*REMINDER_COLUMNS), REMINDER_DATES).where(
        (F.col("first_reminder") == day) | (F.col("second_reminder") == day))


def refund_backfill_of(requests: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refund requests with blank refund statuses filled from refunded payments and blank dates stamped.

    `payments` holds (tx_id, status). Values already present are kept.
    """
    return backfill_refunds(requests, payments, as_of, REFUND_STATUS_COLUMNS)


def store_refund_requests(requests: DataFrame, root: str) -> None:
    """Keep the refund requests under `root`, where `store_refund_statuses` fills them in."""
    number, _ = snapshots.current(requests.sparkSession, root)
    snapshots.commit(requests.sparkSession, root, snapshots.write_parts(requests, REQUEST_KEY, root), number)


def stored_refund_requests(spark: SparkSession, root: str) -> DataFrame:
    """The refund requests as of the newest commit."""
    _, paths = snapshots.current(spark, root)
    return spark.read.parquet(*paths.values())


def store_refund_statuses(spark: SparkSession, payments: DataFrame, root: str, as_of=DEFAULT_AS_OF) -> int:
    """Fill the blank refund statuses of the stored requests, and keep the result; return the number of parts rewritten.

    Parts without a newly refunded request stay as they are. All others are switched at once, so a run that
    stops half-way changes nothing, and a second run finds nothing to fill.
    """
    number, paths = snapshots.current(spark, root)
    filled_columns = [c for _, *names in REFUND_STATUS_COLUMNS.values() for c in names]
    before = F.struct(*[F.col(f"`{c}`") for c in filled_columns])
    stored = spark.read.parquet(*paths.values()).withColumn("_before", before)
    filled = refund_backfill_of(stored, payments, as_of)
    return snapshots.replace_changed_parts(filled, ~before.eqNullSafe(F.col("_before")), REQUEST_KEY, root, number, paths)


def send_refund_requests(spark: SparkSession, requests: DataFrame, ledger_path: str) -> DataFrame:
    """Append the unsent refund requests to the ledger at `ledger_path`; return them."""
    return append_unsent(spark, requests, ledger_path, REFUND_MATCH_COLUMNS)


def record_reminders(reminders: DataFrame, ledger_path: str) -> None:
    """Append reminders sent before, from a sheet of REMINDER_COLUMNS and REMINDED_ON, to the ledger."""
    with_dates(reminders, [*REMINDER_DATES, REMINDED_ON]).select(*REMINDER_COLUMNS, REMINDED_ON).write.mode(
        "append").partitionBy(REMINDED_ON).parquet(ledger_path)


def send_renewal_reminders(spark: SparkSession, contracts: DataFrame, ledger_path: str,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append the contract reminders of `as_of` that the ledger lacks for that day; return them.

    A contract's first reminder never stands in the way of its second. A rerun appends nothing.
    """
    return append_unsent_of_day(spark, reminders_due(contracts, as_of), ledger_path, REMINDER_COLUMNS, REMINDED_ON, as_of)
