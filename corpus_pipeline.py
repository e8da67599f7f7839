"""Raw documents to packed training batches, in five stages.

Each stage takes (spark, docs, base_dir) and works on all rows that the stage
before it kept. Every stage but the last returns the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.llm import near_duplicates, packing, quality, repeated_passages, similar_lines
from leadflow.session import work_dir
from leadflow.sources.tables import read_table

STAGES = [
    ("quality rules", quality.drop_low_quality),
    ("line dedup", similar_lines.drop_repeated_lines),
    ("near-duplicate documents", near_duplicates.drop_near_duplicates),
    ("repeated passages", repeated_passages.drop_repeated_passages),
    ("packing", packing.pack_kept),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch of every document that survives; each stage's rows are kept as Parquet in the shared work folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}.parquet"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
