"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session clock (all stored times are UTC
# wall-clock values without zone), ANSI casts, adaptive execution with skew
# handling (the interaction log has hot leads), no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Extra settings for a large cluster: many initial shuffle partitions that
# adaptive execution coalesces to ~256 MB each, 256 MB scan splits, and an
# RocksDB state store for the streaming de-duplication state.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "leadflow", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings above plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for checkpoints and intermediate tables of one run.

    It lives under the shared folder the cluster names in
    `spark.checkpoint.dir`. Only a local-mode session without that setting
    falls back to a new folder under the machine's temp directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        import uuid
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return tempfile.mkdtemp(prefix=f"{name}-")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints at spark.checkpoint.dir when the context has none."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="leadflow-ckpt-")
    spark.sparkContext.setCheckpointDir(base)


def limit_batches(spark: SparkSession) -> None:
    """Send rows to Python functions in batches of about 4 MB, unless the session names a size of its own.

    Spark goes by the number of rows, which suits short ones. With whole texts a batch takes tens of megabytes, several
    times over, and the executor's process keeps much of that memory after it is freed.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, "4m")


def stored(df: DataFrame) -> DataFrame:
    """`df` as a checkpoint, for jobs that shuffle much in several steps.

    The shuffle files behind it go as soon as it is written. Spark otherwise keeps them until its driver happens to
    collect garbage, so that those of all steps can pile up.
    """
    spark, name = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        return df.select("*").checkpoint()  # a query takes the setting of the moment it is made
    finally:
        spark.conf.set(name, before)


def env_flag(name: str) -> bool:
    return os.environ.get(name, "").lower() in ("1", "true", "yes")
