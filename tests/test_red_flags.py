import pytest
from pyspark.sql import functions as F

from leadflow.plans import red_flags as RF
from leadflow.sources.snapshots import read_bundle
from tests.compare import assert_same

CASES = [
    (RF.sales_cadence_flags, RF.SALES_CADENCE_FLAGS_SQL),
    (RF.delayed_tasks, RF.DELAYED_TASKS_SQL),
    (RF.no_active_tasks, RF.NO_ACTIVE_TASKS_SQL),
    (RF.ageing_leads, RF.AGEING_LEADS_SQL),
    (RF.ageing_branch_pivot, RF.AGEING_BRANCH_PIVOT_SQL),
    (RF.ageing_counsellor_pivot, RF.AGEING_COUNSELLOR_PIVOT_SQL),
    (RF.red_flag_counts, RF.RED_FLAG_COUNTS_SQL),
    (RF.red_flag_lead_lists, RF.RED_FLAG_LEAD_LISTS_SQL),
    (RF.previous_task_time, RF.PREVIOUS_TASK_TIME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same(query(spark, base_dir), sql, base_dir)


def test_delayed_tasks_non_empty_on_a_busy_day(spark, sf001):
    day = "2025-10-22"
    found = RF.delayed_tasks(spark, sf001, as_of=day)
    assert found.count() > 0
    assert_same(found, RF.DELAYED_TASKS_SQL.replace("2026-01-01", day), sf001)
    assert RF.sales_cadence_flags(spark, sf001).count() > 0


def test_working_dates_saturday_gives_monday_twice(spark):
    df = spark.createDataFrame([("2025-01-04",)], "d string").select(F.to_date("d").alias("p"))
    row = df.select(*[c.alias(f"p{i}") for i, c in enumerate(RF.working_dates(F.col("p")), 1)]).first()
    assert [str(v) for v in row] == ["2025-01-04", "2025-01-06", "2025-01-06", "2025-01-07", "2025-01-08"]


def test_report_digest_runs(spark, sf001):
    df = RF.counsellor_red_flag_report(spark, sf001)
    assert df.count() > 0 and "sales_cadence_leads" in df.columns


def test_lists_agree_with_the_counts_of_their_report(spark, sf001, tmp_path):
    names = RF.publish_red_flag_report(spark, sf001, str(tmp_path), as_of="2025-10-22")
    report = read_bundle(spark, str(tmp_path))
    assert list(report) == names
    lists = report["red_flag_lead_lists"]
    assert lists.count() == lists.select("report", "lead_id").distinct().count()
    listed = {r.report for r in lists.collect()}
    assert {"sales_cadence", "delayed_tasks", "processing"} <= listed
    assert {r.report for r in report["red_flag_counts"].collect()} <= listed
