import datetime as dt

import pytest

from leadflow.plans import housing, loans
from tests.compare import assert_same


def test_lead_mart_matches_reference_sql(spark, base_dir):
    mart = loans.loan_lead_mart(spark, base_dir)
    assert mart.count() == spark.read.parquet(f"{base_dir}/loan_leads.parquet").count()
    assert_same(mart.select("lead_id", "calls", "answered_calls", "last_change_at", "status_before_lost",
                            "opportunity_at", "logged_in_at"), loans.LOAN_CHANGES_SQL, base_dir)


def test_stage_mart_matches_reference_sql(spark, base_dir):
    assert_same(loans.loan_stage_mart(spark, base_dir), loans.LOAN_STAGE_MART_SQL, base_dir)


def test_booking_initiations_match_reference_sql(spark, base_dir):
    found = housing.booking_initiations(spark, base_dir)
    assert_same(found, housing.BOOKING_INITIATIONS_SQL, base_dir)
    ids = [r.form_id for r in found.collect()]
    assert ids == sorted(ids, reverse=True) and ids


@pytest.mark.parametrize("amount,bucket", [(None, None), (-1, None), (0, "0-20 L"), (2_000_000, "0-20 L"),
                                           (2_000_001, "20-40 L"), (10_000_000, "80-100 L"), (10_000_001, "> 1 cr")])
def test_amount_buckets(spark, amount, bucket):
    row = spark.createDataFrame([(amount,)], "amount long").select(loans.amount_bucket("amount").alias("b")).first()
    assert row.b == bucket


def test_partner_and_lender_marts_keep_their_grain(spark, sf001):
    entities = loans.loan_partner_mart(spark, sf001).collect()
    assert len({r.entity_id for r in entities}) == len(entities) > 0
    assert all(r.logged_in_flag >= r.sanctioned_flag >= r.true_sanctioned_flag for r in entities)
    lenders = loans.lender_mart(spark, sf001).collect()
    assert len({r.application_id for r in lenders}) == len(lenders) > 0
    assert min(r.created_at for r in lenders) >= dt.datetime(2025, 9, 1)


def test_lost_extracts_cover_the_two_days_before(spark, sf001):
    days = {dt.date(2025, 12, 30), dt.date(2025, 12, 31)}
    lost = [r for r in loans.loan_lost_extracts(spark, sf001).collect() if r.extract != "opportunity"]
    assert all(r.lost_date in days and r.status == "LOST" for r in lost)
    found = housing.housing_lost_extracts(spark, sf001).collect()
    assert found and all((r.lost_date if r.extract == "lost" else r.opportunity_date) in days for r in found)


def test_housing_extract_leaves_out_recent_hand_overs(spark, tmp_path, sf001):
    """Made-up leads: handed over by the loan unit 45 and 46 days before, and by another unit."""
    noon = dt.datetime(2025, 12, 31, 12)
    units = {1: ("loan", 45), 2: ("loan", 46), 3: ("counselling", 1)}
    rows = [(i, f"n{i}", None, None, noon, "LOST", "India", "01-2026", None, None, None, "Budget", 0, None, None, None,
             noon, [], [(unit, dt.datetime(2026, 1, 1) - dt.timedelta(days))], [])
            for i, (unit, days) in units.items()]
    schema = spark.read.parquet(f"{sf001}/housing_leads.parquet").schema
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/housing_leads.parquet")
    spark.read.parquet(f"{sf001}/staff.parquet").write.parquet(f"{tmp_path}/staff.parquet")
    assert {r.lead_id for r in housing.housing_lost_extracts(spark, str(tmp_path)).collect()} == {2, 3}


def test_qualified_conversions_are_sent_once(spark, sf001, tmp_path):
    ledger = f"{tmp_path}/sent"
    expected = loans.conversion_qualified(spark, sf001).distinct().count()
    loans.send_qualified_conversions(spark, sf001, ledger)
    loans.send_qualified_conversions(spark, sf001, ledger)
    assert spark.read.parquet(ledger).count() == expected > 0
    every = {r.email for r in loans.conversion_caterable(spark, sf001, loans.UPLOAD_SINCE).collect()}
    assert {r.email for r in loans.conversion_qualified(spark, sf001).collect()} <= every


def test_a_lead_that_became_an_opportunity_again_is_called(spark, sf001):
    """The extract equals a plain search of the audit, on a day that has leads with an earlier opportunity."""
    history = {}
    for r in spark.read.parquet(f"{sf001}/loan_status_history.parquet").distinct().orderBy("history_id").collect():
        history.setdefault(r.lead_id, []).append(r)
    shift, starts = dt.timedelta(minutes=330), {}
    for lead, rows in history.items():
        starts[lead] = [b.history_date + shift for a, b in zip([None, *rows], rows)
                        if b.status == "OPPORTUNITY" and (a is None or a.status != "OPPORTUNITY")]
    open_leads = {r.id for r in spark.read.parquet(f"{sf001}/loan_leads.parquet").collect()
                  if r.status == "OPPORTUNITY" and r.is_repeated == 0 and starts.get(r.id)}
    again = [lead for lead in open_leads if len(starts[lead]) > 1] or sorted(open_leads)
    day = max(starts[again[0]]).date() + dt.timedelta(1)
    found = {r.lead_id for r in loans.loan_lost_extracts(spark, sf001, str(day)).collect() if r.extract == "opportunity"}
    assert again[0] in found
    assert found == {lead for lead in open_leads if 1 <= (day - max(starts[lead]).date()).days <= 2}
