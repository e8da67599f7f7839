import datetime as dt

from pyspark.sql import functions as F

from leadflow.operators.ledger import append_unsent, refund_backfill
from leadflow.operators.matching import split_by_any_key, unsent
from leadflow.sources.sheets import type_sheet, with_dates


def test_unsent_treats_null_as_equal(spark):
    new = spark.createDataFrame([("a", None), ("b", "x"), ("c", "y")], "k string, v string")
    ledger = spark.createDataFrame([("a", None), ("b", "z")], "k string, v string")
    got = sorted(tuple(r) for r in unsent(new, ledger, ["k", "v", "missing"]).collect())
    assert got == [("b", "x"), ("c", "y")]


def test_unsent_needs_a_shared_column(spark):
    new = spark.createDataFrame([("a",)], "k string")
    ledger = spark.createDataFrame([("a",)], "j string")
    try:
        unsent(new, ledger, ["k"])
        raise AssertionError("expected an error")
    except ValueError:
        pass


def test_append_twice_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "ledger")
    (tmp_path / "ledger" / "_temporary").mkdir(parents=True)  # a first append that stopped
    # Made-up conversion rows for the test.
    new = spark.createDataFrame([("gc1", "2025-01-01 10:00:00", None), ("gc2", "2025-01-02 11:00:00", "5")],
                                "click string, at string, value string")
    append_unsent(spark, new, path, ["click", "at", "value"])
    append_unsent(spark, new, path, ["click", "at", "value"])
    assert spark.read.parquet(path).count() == 2


def test_split_by_any_key_partitions_rows(spark):
    rows = spark.createDataFrame([("1", "a"), ("2", ""), ("", "c"), ("", ""), ("1", "a")], "p string, e string")
    base = spark.createDataFrame([("1", "x"), ("9", "c"), ("", "")], "p string, e string")
    hit, miss = split_by_any_key(rows, base, {"p": (F.col("p"), F.col("p")), "e": (F.col("e"), F.col("e"))})
    assert sorted(tuple(r) for r in hit.collect()) == [("", "c"), ("1", "a"), ("1", "a")]
    assert sorted(tuple(r) for r in miss.collect()) == [("", ""), ("2", "")]


def test_refund_backfill_fills_only_blanks(spark):
    # Made-up payment and refund-request rows for the test.
    payments = spark.createDataFrame([("t1", "Refunded"), ("t2", "paid"), ("t3", "refunded")], "tx_id string, status string")
    req = spark.createDataFrame([("t1", "", None), ("t2", "", None), ("t3", "held", None), (None, None, None)],
                                "pf_tx string, pf_status string, pf_date string")
    out = refund_backfill(req, payments, "2026-01-01", {"pf": ("pf_tx", "pf_status", "pf_date")}).collect()
    got = sorted((r.pf_tx or "", r.pf_status, r.pf_date) for r in out)
    assert got == [("", None, None), ("t1", "Refunded", "2026-01-01"), ("t2", "", None), ("t3", "held", None)]


def test_sheet_typing_is_lenient(spark):
    df = spark.createDataFrame([("04/12/2025 10:30", "x"), ("junk", "y"), ("", "z")], "submitted_on string, n string")
    out = type_sheet(df, timestamp_cols=["submitted_on"], timestamp_format="dd/MM/yyyy HH:mm").collect()
    assert [r.submitted_on for r in out] == [dt.datetime(2025, 12, 4, 10, 30), None, None]


def test_each_column_tells_its_date_format(spark):
    rows = [("01/02/2026", "01/02/2026", "2026-02-01", "x"), ("31/01/2026", "01/31/2026", " 2026-1-31 ", None), ("tbc", "", None, "y")]
    df = with_dates(spark.createDataFrame(rows, "a string, b string, c string, `d e` string"), ["a", "b", "c", "d e"])
    first, last = dt.date(2026, 2, 1), dt.date(2026, 1, 31)
    assert [tuple(r) for r in df.collect()] == [
        (first, dt.date(2026, 1, 2), first, None), (last, last, last, None), (None, None, None, None)]
