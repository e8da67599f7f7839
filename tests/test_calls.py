import math

import pytest
from pyspark.sql import functions as F

from leadflow.plans import calls as CP
from tests.compare import assert_same, duck

CASES = [
    (CP.call_seconds, CP.CALL_SECONDS_SQL),
    (CP.call_stats_associate, CP.CALL_STATS_ASSOCIATE_SQL),
    (CP.call_stats_counsellor, CP.CALL_STATS_COUNSELLOR_SQL),
    (CP.call_event_summary, CP.CALL_EVENT_SUMMARY_SQL),
    (CP.call_heavy_hitters, CP.CALL_HEAVY_HITTERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same(query(spark, base_dir), sql, base_dir)


def test_validation_partitions_input(spark, base_dir):
    out = CP.call_log_validation(spark, base_dir)
    raw = spark.read.parquet(f"{base_dir}/call_log.parquet")
    assert out.count() == raw.count()
    not_dup = out.where(F.coalesce(F.col("reason"), F.lit("")) != "duplicate")
    assert not_dup.count() == raw.select("id").distinct().count()
    assert not_dup.select("id").distinct().count() == not_dup.count()
    # Brute force of the reason rules on one copy per id.
    con = duck(base_dir)
    want = dict(con.execute(f"""
        WITH c AS (SELECT DISTINCT * FROM call_log),
        s AS (SELECT *, {CP._SECONDS} AS seconds FROM c)
        SELECT coalesce(CASE
          WHEN ((service IN ('OZONETEL','CALL_LOGGER') AND status = 'COMPLETED') OR
                (service = 'KNOWLARITY' AND status = 'Connected') OR
                (service = 'SALES_TRAIL' AND status = 'ANSWERED')) AND seconds IS NULL THEN 'bad_duration'
          WHEN status IS NULL OR trim(status, ' ') = '' THEN 'missing_status'
          WHEN direction IS NULL OR trim(direction, ' ') = '' THEN 'missing_direction' END, 'clean') AS r,
          count(*) FROM s GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in not_dup.groupBy(F.coalesce("reason", F.lit("clean"))).count().collect()}
    assert got == want


def test_validation_independent_of_partitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/call_log.parquet")
    from leadflow.operators.calls import validate_calls
    a = validate_calls(raw.repartition(7)).groupBy("verdict", "reason").count()
    b = validate_calls(raw.repartition(1)).groupBy("verdict", "reason").count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_approx_distinct_within_bounds(spark, base_dir):
    got = {(r.agent_id, r.month): (r.leads_called, r.calls)
           for r in CP.approx_distinct_leads_called(spark, base_dir).collect()}
    want = duck(base_dir).execute("""
        SELECT agent_id, date_trunc('month', CAST(created_at + INTERVAL 330 MINUTE AS DATE)) AS m,
               count(DISTINCT lead_id), count(DISTINCT id)
        FROM call_log WHERE agent_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(want)
    for agent, m, exact, calls in want:
        est, c = got[(agent, m.date() if hasattr(m, "date") else m)]
        assert c == calls
        if exact < 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.05 * exact


def test_quantiles_rank_within_one_percent(spark, base_dir):
    got = CP.call_seconds_quantiles(spark, base_dir).collect()
    con = duck(base_dir)
    con.execute(f"CREATE TEMP TABLE s AS SELECT DISTINCT id, service, created_at, {CP._SECONDS} AS seconds "
                "FROM call_log")
    groups = con.execute("""
        SELECT service, date_trunc('month', CAST(created_at + INTERVAL 330 MINUTE AS DATE)) AS m, count(*)
        FROM s WHERE seconds IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(v for (v,) in con.execute(
            "SELECT seconds FROM s WHERE seconds IS NOT NULL AND service = ? AND "
            "date_trunc('month', CAST(created_at + INTERVAL 330 MINUTE AS DATE)) = ?",
            [r.service, r.month]).fetchall())
        assert r.calls == len(vals) and r.p50_seconds <= r.p90_seconds
        for p, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_plain_seconds_are_digits_only(spark):
    from leadflow.functions.text import call_seconds
    rows = spark.createDataFrame([("SALES_TRAIL", "ANSWERED", None, d) for d in ("45", " 45 ", "-5", "", None, "7x")],
                                 "service string, status string, call_duration string, duration string")
    assert [r[0] for r in rows.select(call_seconds()).collect()] == [45, None, None, None, None, None]
