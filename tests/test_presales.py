import pytest
from pyspark.sql import functions as F

from leadflow.plans import presales as PS
from leadflow.sources.snapshots import read_bundle
from tests.compare import assert_same

CASES = [
    (PS.presales_lead_base, PS.PRESALES_LEAD_BASE_SQL),
    (PS.channel_window_counts, PS.CHANNEL_WINDOW_COUNTS_SQL),
    (PS.intake_window_counts, PS.INTAKE_WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same(query(spark, base_dir), sql, base_dir)


def test_busy_day_has_counts_and_shares(spark, sf001):
    df = PS.channel_window_counts(spark, sf001, as_of="2025-06-01")
    rows = {r.channel: r for r in df.collect()}
    assert len(rows) == 8 and rows["Total"].sort_order == 8
    assert rows["Total"].last_90 == sum(r.last_90 for k, r in rows.items() if k != "Total") > 0
    shares = [int(r.share_last_90[:-1]) for k, r in rows.items() if k != "Total"]
    assert 97 <= sum(shares) <= 103


def test_empty_base_still_has_total_row(spark, sf001):
    df = PS.intake_window_counts(spark, sf001, as_of="2030-01-01")
    rows = df.collect()
    assert [r.hybrid_intake for r in rows] == ["Total"]
    assert rows[0].share_last_7 == "100%" and rows[0].last_7 == 0


def test_summary_has_fourteen_tables(spark, sf001):
    df = PS.presales_summary(spark, sf001, as_of="2025-06-01")
    assert df.select("summary").distinct().count() == 14
    assert df.where(F.col("category") == "Total").count() == 14


def test_intakes_seen_yesterday_are_shown_in_every_scope(spark):
    import datetime as dt
    day = dt.date(2025, 6, 1)
    rows = [("UK", "Fall,2026", 1), ("UK", "Fall,2026", 5), ("UK", "Fall,2027", 40), ("USA", "Spring,2026", 1), ("USA", None, 1)]
    base = spark.createDataFrame(
        [(country, intake, day - dt.timedelta(days=back), "PhD", "", "others", "No", "Yes") for country, intake, back in rows],
        "dest_country string, hybrid_intake string, lead_created_date date, level_of_study string, branch string, "
        "channel string, otp_verified string, has_passport string")
    found = {(r.summary, r.category): (r.sort_order, r.yesterday, r.last_7, r.last_90)
             for r in PS.presales_summary_of(base, "2025-06-01").collect()}
    assert {k[1]: v for k, v in found.items() if k[0] == "intake_uk"} == {
        "Spring,2026": (1, 0, 0, 0), "Fall,2026": (2, 1, 2, 2), "Others": (3, 0, 0, 0), "Total": (4, 1, 2, 2)}
    assert found["intake_usa", "Fall,2026"] == (2, 0, 0, 0) and found["intake_all", "Total"] == (4, 3, 4, 4)
    assert found["branch_uk", "others"] == (1, 1, 2, 3) and ("passport_all", "Yes") in found


def test_summaries_agree_with_those_counted_one_by_one(spark, base_dir):
    base = PS.presales_lead_base(spark, base_dir, "2025-06-01").persist()
    found = PS.presales_summary_of(base, "2025-06-01").where("summary = 'channel_all'").drop("summary").collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in PS.channel_window_counts_of(base, "2025-06-01").collect()}
    base.unpersist()


def test_the_plan_reads_the_lead_base_once(spark, sf001):
    plan = PS.presales_summary(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 5  # leads, staff, status audit, tags and branches


def test_published_summaries(spark, sf001, tmp_path):
    names = PS.publish_presales_report(spark, sf001, str(tmp_path), as_of="2025-06-01")
    assert len(names) == 14
    total = read_bundle(spark, str(tmp_path))["otp_all"].where("category = 'Total'").collect()
    assert len(total) == 1 and int(total[0].last_90) > 0


def test_summary_counts_a_lead_in_its_counsellors_branch(spark, base_dir):
    from leadflow.plans.presales import presales_lead_base_of
    from leadflow.sources.tables import Tables
    t = Tables(spark, base_dir)
    found = {r.lead_id: r.branch for r in presales_lead_base_of(t, counsellor_branch=True).collect()}
    branch = {r.id: r.name for r in t.branches.collect()}
    home = {r.id: r.branch_id for r in t.staff.collect()}
    leads = {r.id: branch.get(home.get(r.counsellor_id) or r.branch_id) for r in t.leads.collect()}
    assert found and found == {i: leads[i] for i in found}
