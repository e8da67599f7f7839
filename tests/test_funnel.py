import pytest
from pyspark.sql import functions as F

from leadflow.operators import history as H
from leadflow.plans import funnel
from tests.compare import assert_same, schema_of

CASES = [
    (funnel.status_milestones, funnel.STATUS_MILESTONES_SQL),
    (funnel.status_transitions, funnel.STATUS_TRANSITIONS_SQL),
    (funnel.cycle_bounds, funnel.CYCLE_BOUNDS_SQL),
    (funnel.cycle_milestones, funnel.CYCLE_MILESTONES_SQL),
    (funnel.final_status_summary, funnel.FINAL_STATUS_SUMMARY_SQL),
    (funnel.last_status_change, funnel.LAST_STATUS_CHANGE_SQL),
    (funnel.status_before_lost_distinct, funnel.STATUS_BEFORE_LOST_DISTINCT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same(query(spark, base_dir), sql, base_dir)


def test_transitions_do_not_depend_on_block_width(spark, odd):
    hist = spark.read.parquet(f"{odd}/status_history.parquet")
    wide = sorted(map(tuple, H.status_transitions(hist).collect()))
    narrow = sorted(map(tuple, H.status_transitions(hist, block_width=3).collect()))
    assert wide == narrow and len(wide) > 0


def test_transitions_example(spark):
    rows = [(1, 7, "2024-01-01 00:00:00", "A"), (2, 7, "2024-01-02 00:00:00", "A"),
            (3, 7, "2024-01-03 00:00:00", "B"), (3, 7, "2024-01-03 00:00:00", "B"),
            (4, 7, "2024-01-04 00:00:00", "B"), (5, 7, "2024-01-05 00:00:00", "A")]
    df = (spark.createDataFrame(rows, "history_id long, lead_id long, d string, status string")
          .withColumn("history_date", F.col("d").cast("timestamp_ntz")).drop("d"))
    for width in (1, 2, 1 << 20):
        got = sorted((r.history_id, r.previous_status)
                     for r in H.status_transitions(df, block_width=width).collect())
        assert got == [(1, None), (3, "A"), (5, "B")]


def test_status_milestones_schema(spark, sf001):
    df = funnel.status_milestones(spark, sf001)
    assert schema_of(df)[0] == ("lead_id", "bigint")
    assert all(t == "timestamp_ntz" for _, t in schema_of(df)[1:])


def test_a_hot_lead_is_spread_over_the_blocks_of_its_history(spark, sf001):
    """Made-up audit: all rows belong to one lead. Small blocks give the same milestones, in more than one task."""
    from pyspark.sql import functions as F

    from leadflow.operators import history as H
    audit = spark.read.parquet(f"{sf001}/status_history.parquet").withColumn("lead_id", F.lit(1).cast("long")).limit(4000)
    audit = audit.dropDuplicates(["history_id"]).persist()
    bounds = H.cycle_bounds(H.status_transitions(audit))
    whole = H.cycle_milestones(audit, bounds).collect()
    assert len(whole) == 1 and whole == H.cycle_milestones(audit, bounds, block_width=100).collect()
    rows = H._with_bounds(audit, bounds, 100).repartition(8, "lead_id", "_block")
    assert rows.select(F.spark_partition_id()).distinct().count() > 4
    audit.unpersist()
