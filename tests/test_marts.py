import os

from pyspark.sql import functions as F

from leadflow.plans import marts as M
from tests.compare import assert_same, duck


def test_lead_mart_one_row_per_lead(spark, base_dir):
    mart = M.lead_mart(spark, base_dir)
    n = spark.read.parquet(f"{base_dir}/leads.parquet").count()
    assert mart.count() == n
    assert mart.select("lead_id").distinct().count() == n
    assert len(mart.columns) > 100


def test_lead_mart_agrees_with_parts(spark, sf001):
    from leadflow.plans import calls, funnel
    mart = M.lead_mart(spark, sf001)
    ms = funnel.status_milestones(spark, sf001).select("lead_id", F.col("lost_at").alias("x"))
    assert mart.join(ms, "lead_id").where(~F.col("lost_at").eqNullSafe(F.col("x"))).count() == 0
    cs = calls.call_stats_counsellor(spark, sf001).select("lead_id", F.col("calls").alias("x"))
    assert mart.join(cs, "lead_id").where(F.col("cnslr_calls") != F.col("x")).count() == 0


def test_refresh_row_counts(spark, base_dir, tmp_path):
    got = {r.table_name: r.rows for r in M.counselling_mart_refresh(spark, base_dir, str(tmp_path)).collect()}
    want = dict(duck(base_dir).execute(M.COUNSELLING_MART_REFRESH_SQL).fetchall())
    assert got == want


def test_retry_reruns_once():
    calls = []

    def job():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("first run fails")
        return "ok"
    assert M.run_with_retry(job, retries=1, delay_seconds=0) == "ok" and len(calls) == 2


def test_progress_columns(spark, base_dir):
    assert_same(M.lead_progress_columns(spark, base_dir), M.LEAD_PROGRESS_COLUMNS_SQL, base_dir)
    assert set(M.lead_progress_columns(spark, base_dir).columns) <= set(M.lead_mart(spark, base_dir).columns)


def below(plan: str, node: str) -> list[str]:
    """For each line of a plan with `node` in it, the lines of the plan below that one."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if node in line:
            end = next((k for k in range(i + 1, len(lines)) if depth[k] <= depth[i]), len(lines))
            found.append("\n".join(lines[i + 1:end]))
    return found


def test_leads_meet_their_students_before_they_get_wide(spark, sf001):
    """Only plain leads are dealt by student: what is known of a lead joins afterwards."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = M.lead_mart(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    dealt = below(plan, "Exchange hashpartitioning(student_id")
    assert dealt and not any("Join" in part for part in dealt)


def test_each_row_of_a_repeated_lead_keeps_the_stages_of_its_own_student(spark, odd, tmp_path):
    """Made-up rows: some leads come again under another student, and some without a student."""
    for path in os.listdir(odd):
        if path != "leads.parquet":
            os.symlink(f"{odd}/{path}", tmp_path / path)
    leads = spark.read.parquet(f"{odd}/leads.parquet").withColumn("admission_agent_id", F.lit(1).cast("long")) \
        .withColumn("status", F.lit("OFFER"))
    again = leads.where("id % 3 = 0").withColumn("student_id", F.when(F.col("id") % 2 == 0, F.col("student_id") + 1))
    leads.unionByName(again).coalesce(1).write.parquet(f"{tmp_path}/leads")
    os.symlink(next(tmp_path.glob("leads/*.parquet")), tmp_path / "leads.parquet")
    got = M.lead_progress_columns(spark, str(tmp_path)).select("lead_id", "is_aip", "is_offer")
    assert got.agg(F.count_distinct("is_aip", "is_offer")).head()[0] > 1
    assert_same(got, """
SELECT l.id AS lead_id,
  CAST(coalesce(l.student_id IN (SELECT student_id FROM applications WHERE status <> 'NOT_APPLIED')
    AND l.id IN (SELECT lead_id FROM status_history WHERE status IN ('ADMISSION IN PROCESS', 'OFFER', 'DEPOSIT')),
    false) AS INT) AS is_aip,
  CAST(coalesce(l.student_id IN (SELECT student_id FROM applications WHERE status <> 'NOT_APPLIED' AND offer_letter <> '')
    AND l.id IN (SELECT lead_id FROM status_history WHERE status IN ('OFFER', 'DEPOSIT')), false) AS INT) AS is_offer
FROM leads l""", str(tmp_path))
