"""Reading the CRM tables.

Every table is one Parquet dataset named `<name>.parquet` under a base folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRM_TABLES = (
    "leads", "status_history", "call_log", "tasks", "notes", "lead_tags",
    "applications", "application_history", "conversion_forms", "staff",
    "branches", "partner_leads",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a dataset holds at least one data file: a first write that stopped leaves a folder without any."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        return False
    root = files.makeQualified(target).toString().rstrip("/") + "/"
    found = files.listFiles(target, True)
    while found.hasNext():
        inner = found.next().getPath().toString().removeprefix(root).split("/")
        if not any(name.startswith(("_", ".")) for name in inner):
            return True
    return False


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table of the base folder."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy, memoised access to the tables of one base folder: `t.leads`, `t["tasks"]`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def memo(self, name: str, build):
        """A derived frame built once per table set (shared by the reports built on it)."""
        key = "memo:" + name
        if key not in self._frames:
            self._frames[key] = build()
        return self._frames[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
