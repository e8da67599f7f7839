import pytest

from leadflow.plans import ledgers
from leadflow.sources import snapshots

# Made-up sheet rows for the tests (names, e-mails and ids are invented).
REFUND_COLS = ["Timestamp", "Lead Link", "Email address", "Platform Fee Transaction ID", "Deposit Transaction ID",
               "PF Refund Status", "PF Refund Date", "Deposit Refund Status", "Deposit Refund Date"]
RENEWAL_COLS = ["party", "renewal_date", "first_reminder", "second_reminder"]


def _frame(spark, rows, cols):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))


def test_refund_requests_unsent_null_equal_and_repeats(spark):
    form = _frame(spark, [
        ("t1", "crm/leads/1", None, "PF-1", None, "", "", "", ""),      # in ledger, NULLs on both sides
        ("t2", "crm/leads/2", "b@x.test", "PF-2", "DEP-2", "", "", "", ""),
        ("t2", "crm/leads/2", "b@x.test", "PF-2", "DEP-2", "", "", "", ""),  # repeated form row
        ("t3", "crm/leads/3", "c@x.test", "PF-3", None, "", "", "", ""),  # differs from ledger in e-mail
    ], REFUND_COLS)
    ledger = _frame(spark, [
        ("t1", "crm/leads/1", None, "PF-1", None, "Refunded", "2025-01-01", "", ""),
        ("t3", "crm/leads/3", "other@x.test", "PF-3", None, "", "", "", ""),
    ], REFUND_COLS)
    got = sorted(r["Lead Link"] for r in ledgers.refund_requests_unsent_of(form, ledger).collect())
    assert got == ["crm/leads/2", "crm/leads/2", "crm/leads/3"]


def test_first_and_second_reminders_each_go_out_once(spark, tmp_path):
    path = str(tmp_path / "reminders")
    contracts = _frame(spark, [
        ("Ana", "31/01/2026", "01/12/2025", "01/01/2026"),
        ("Ana", "31/01/2026", "01/12/2025", "01/01/2026"),  # repeated sheet row
        ("Ben", "28/02/2026", "01/01/2026", "tbc"),
        (None, "28/02/2026", "01/01/2026", None),
        ("Cy", "13/03/2026", "soon", "13/02/2026"),
    ], RENEWAL_COLS)
    send = lambda day: sorted(str(r.party) for r in ledgers.send_renewal_reminders(spark, contracts, path, day).collect())
    assert send("2025-12-01") == ["Ana"]
    assert send("2026-01-01") == ["Ana", "Ben", "None"]
    assert send("2026-01-01") == []
    assert send("2026-02-13") == ["Cy"]
    assert spark.read.parquet(path).count() == 5


def test_an_append_reads_only_its_day(spark, tmp_path):
    path = str(tmp_path / "reminders")
    sent = _frame(spark, [("Ana", "2026-01-31", "2025-12-01", "2026-01-01", d) for d in ("2025-12-01", "2026-01-01")],
                  [*RENEWAL_COLS, "reminded_on"])
    ledgers.record_reminders(sent, path)
    (tmp_path / "reminders" / "reminded_on=2025-12-01" / "broken.parquet").write_text("not a table")
    contracts = _frame(spark, [("Ana", "31/01/2026", "01/12/2025", "01/01/2026"), ("Di", "31/01/2026", None, "01/01/2026")],
                       RENEWAL_COLS)
    found = ledgers.send_renewal_reminders(spark, contracts, path, "2026-01-01").collect()
    assert [r.party for r in found] == ["Di"]


def test_filled_statuses_are_stored_where_they_changed(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "requests")
    form = _frame(spark, [(f"t{i}", f"l{i}", None, f"PF-{i}", None if i % 2 else f"DEP-{i}", "", None, "", "")
                          for i in range(300)], REFUND_COLS)
    paid = spark.createDataFrame([("PF-7", "refunded"), ("DEP-8", "Refunded"), ("PF-9", "paid")], "tx_id string, status string")
    ledgers.store_refund_requests(form, root)
    before = snapshots.current(spark, root)
    with monkeypatch.context() as m:  # a run that stops just before its commit
        m.setattr(snapshots, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledgers.store_refund_statuses(spark, paid, root, "2026-01-01")
    assert snapshots.current(spark, root) == before
    assert ledgers.store_refund_statuses(spark, paid, root, "2026-01-01") == 2
    after = snapshots.current(spark, root)
    assert sum(after[1][p] != before[1][p] for p in before[1]) == 2
    rows = {tuple(r) for r in ledgers.stored_refund_requests(spark, root).collect()}
    assert rows == {tuple(r) for r in ledgers.refund_backfill_of(form, paid, "2026-01-01").collect()} and len(rows) == 300
    assert ledgers.store_refund_statuses(spark, paid, root, "2026-01-02") == 0
    with pytest.raises(snapshots.ConcurrentCommit):
        snapshots.commit(spark, root, {}, before[0])


def test_a_bundle_changes_as_a_whole(spark, tmp_path):
    root = str(tmp_path / "report")
    assert snapshots.read_bundle(spark, root) == {}
    day = lambda n: {name: spark.range(n).selectExpr(f"'{name}' AS name", "id") for name in ("a", "b")}
    assert snapshots.publish_bundle(spark, day(3), root) == ["a", "b"]
    reading = snapshots.read_bundle(spark, root)
    snapshots.publish_bundle(spark, day(5), root)
    (tmp_path / "report" / "manifest-000000000003.json").write_text('{"a": "cut sho')  # a made-up stopped commit
    assert {n: t.count() for n, t in reading.items()} == {"a": 3, "b": 3}
    assert {n: t.count() for n, t in snapshots.read_bundle(spark, root).items()} == {"a": 5, "b": 5}


def test_refund_requests_are_sent_once(spark, tmp_path):
    form = _frame(spark, [("t1", "l1", None, "PF-1", None, "", "", "", ""), ("t2", "l2", "b@x.test", "PF-2", "", "", "", "", "")],
                  REFUND_COLS)
    path = str(tmp_path / "ledger")
    assert ledgers.send_refund_requests(spark, form.limit(1), path).count() == 1
    ledgers.send_refund_requests(spark, form, path)
    ledgers.send_refund_requests(spark, form, path)
    assert spark.read.parquet(path).count() == 2


def test_refund_backfill_fills_only_blanks(spark):
    form = _frame(spark, [
        ("t1", "l1", "a@x.test", "PF-1", "DEP-1", "", "", "", ""),
        ("t2", "l2", "b@x.test", "PF-2", "DEP-2", "Refunded", "2025-05-05", "", "2025-06-06"),
        ("t3", "l3", "c@x.test", "PF-3", None, "", "", "", ""),
    ], REFUND_COLS)
    pay = spark.createDataFrame([("PF-1", "paid"), ("PF-1", "REFUNDED"), ("DEP-1", "paid"),
                                 ("PF-2", "refunded"), ("DEP-2", "Refunded"), ("PF-3", "paid")],
                                "tx_id string, status string")
    got = {r["Lead Link"]: r for r in ledgers.refund_backfill_of(form, pay, "2026-01-01").collect()}
    assert (got["l1"]["PF Refund Status"], got["l1"]["PF Refund Date"]) == ("REFUNDED", "2026-01-01")
    assert (got["l1"]["Deposit Refund Status"], got["l1"]["Deposit Refund Date"]) == ("", "")
    assert (got["l2"]["PF Refund Status"], got["l2"]["PF Refund Date"]) == ("Refunded", "2025-05-05")
    assert (got["l2"]["Deposit Refund Status"], got["l2"]["Deposit Refund Date"]) == ("Refunded", "2025-06-06")
    assert (got["l3"]["PF Refund Status"], got["l3"]["PF Refund Date"]) == ("", "")
    assert len(got) == 3
