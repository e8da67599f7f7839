import os
import tempfile

from pyspark.sql import functions as F

from leadflow.plans import calls as CP
from leadflow.streaming import calls as SC
from leadflow.streaming import status as SS
from tests.compare import assert_same


def split_into_files(spark, src, out, parts):
    """Write the table as `parts` files in shuffled order, copies of some calls in later files."""
    df = spark.read.parquet(src)
    df.withColumn("_p", (F.xxhash64(F.col(df.columns[0]), F.lit(7)) % parts + parts) % parts) \
        .repartition(parts, "_p").drop("_p").write.parquet(out)
    return sorted(os.listdir(out))


def test_call_ingest_survives_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="ingest-")
    src = f"{work}/src"
    df = spark.read.parquet(f"{odd}/call_log.parquet")
    first, second = df.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(f"{src}/a")
    q = SC.start_call_ingest(spark, f"{src}/*", f"{work}/calls", f"{work}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    # Late copies: the second half plus a repeat of some first-half rows arrive after a restart.
    second.unionByName(first.limit(200)).repartition(3).write.parquet(f"{src}/b")
    SC.start_call_ingest(spark, f"{src}/*", f"{work}/calls", f"{work}/ck", max_files_per_trigger=2).awaitTermination()
    assert_same(spark.read.parquet(f"{work}/calls"), CP.CALL_SECONDS_SQL, odd)


def test_daily_counts_equal_batch_result(spark, base_dir):
    work = tempfile.mkdtemp(prefix="daily-")
    split_into_files(spark, f"{base_dir}/call_log.parquet", f"{work}/src", 4)
    SC.start_daily_call_counts(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1).awaitTermination()
    assert_same(SC.daily_call_counts(spark, f"{work}/out"), SC.DAILY_CALL_COUNTS_STREAM_SQL, base_dir)


def test_registered_stream_queries(spark, odd):
    assert_same(SC.call_log_stream_ingest(spark, odd), CP.CALL_SECONDS_SQL, odd)
    assert_same(SS.lead_status_stream(spark, odd), SS.LEAD_STATUS_STREAM_SQL, odd)
    assert_same(SS.status_audit_merge(spark, odd), SS.STATUS_AUDIT_MERGE_SQL, odd)


def test_audit_merge_is_idempotent_and_order_free(spark, odd):
    work = tempfile.mkdtemp(prefix="audit-")
    hist = spark.read.parquet(f"{odd}/status_history.parquet")
    parts = hist.randomSplit([0.3, 0.3, 0.4], seed=11)
    path = f"{work}/audit"
    for i, b in enumerate(reversed(parts)):
        SS.merge_status_batch(spark, b, path, i)
    SS.merge_status_batch(spark, parts[1], path, 1)       # rerun of batch 1 with its own rows
    SS.merge_status_batch(spark, hist, path, 9)           # replay of everything adds nothing
    assert spark.read.parquet(f"{path}/batch_id=9").count() == 0
    assert_same(SS.read_audit(spark, path), SS.STATUS_AUDIT_MERGE_SQL, odd)


def test_lead_status_with_late_rows_over_batches(spark, odd):
    work = tempfile.mkdtemp(prefix="status-")
    split_into_files(spark, f"{odd}/status_history.parquet", f"{work}/src", 5)
    SS.start_lead_status(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=2).awaitTermination()
    assert_same(SS.current_lead_status(spark, f"{work}/out"), SS.LEAD_STATUS_STREAM_SQL, odd)


def test_later_merges_with_default_arguments_add_to_the_copy(spark, odd, tmp_path):
    hist = spark.read.parquet(f"{odd}/status_history.parquet")
    for name, keep in (("a", "history_id % 2 = 0"), ("b", "history_id % 2 = 1")):
        hist.where(keep).write.parquet(f"{tmp_path}/{name}/status_history.parquet")
    (tmp_path / "audit" / "batch_id=0").mkdir(parents=True)  # what a first write that stopped leaves behind
    path = f"{tmp_path}/audit"
    for name in ("a", "b", "a"):
        SS.status_audit_merge(spark, f"{tmp_path}/{name}", path)
    assert_same(SS.read_audit(spark, path), SS.STATUS_AUDIT_MERGE_SQL, odd)


def test_only_what_is_counted_of_a_call_is_dealt_by_its_id(spark, sf001, capsys):
    query = SC.start_daily_call_counts(spark, f"{sf001}/call_log.parquet", tempfile.mkdtemp(prefix="daily-"))
    query.awaitTermination()
    capsys.readouterr()
    query.explain()
    lines = capsys.readouterr().out.splitlines()
    dealt = lines[next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(id" in line) + 1]
    assert "Project" in dealt and "AS day" in dealt and "AS seconds" in dealt


def test_daily_counts_of_calls_with_missing_values(spark, odd, tmp_path):
    """Made-up gaps: calls without lead, service, time, status or duration are counted as the rest."""
    calls = spark.read.parquet(f"{odd}/call_log.parquet")
    for k, name in enumerate(["lead_id", "service", "created_at", "status", "call_duration", "duration"]):
        calls = calls.withColumn(name, F.when(F.col("id") % 7 != k, F.col(name)))
    calls.coalesce(1).write.parquet(f"{tmp_path}/written")
    os.rename(next(tmp_path.glob("written/*.parquet")), tmp_path / "call_log.parquet")
    assert_same(SC.daily_call_counts_stream(spark, str(tmp_path)), SC.DAILY_CALL_COUNTS_STREAM_SQL, str(tmp_path))
