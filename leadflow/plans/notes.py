"""Queries over lead notes: plain text, last two notes, digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import html_to_text
from leadflow.operators.ordering import top_n
from leadflow.sources.tables import read_table


def _notes(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "notes")


def html_note_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every note as plain text, with its length in code points."""
    return (_notes(spark, base_dir)
            .select("id", "lead_id", html_to_text("note").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("int")))


def last_two_notes_of(notes: DataFrame) -> DataFrame:
    rows = top_n(notes.where(F.col("is_deleted") == 0), ["lead_id"], [F.col("id").desc()], 2)
    def pick(k: int, c: str):
        return F.max_by(F.when(F.col("rn") == k, F.col(c)), F.when(F.col("rn") == k, 1))
    return rows.groupBy("lead_id").agg(
        pick(1, "note").alias("last_note"), pick(1, "created_at").alias("last_note_at"),
        pick(2, "note").alias("before_last_note"), pick(2, "created_at").alias("before_last_note_at"))


def last_two_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, text and time of its latest and second-latest undeleted note."""
    return last_two_notes_of(_notes(spark, base_dir))


def note_digest_of(notes: DataFrame) -> DataFrame:
    rows = top_n(notes.where(F.col("created_by_system") == 0), ["lead_id"], [F.col("id").desc()], 2)
    rows = rows.withColumn("text", html_to_text("note"))
    first = F.max_by(F.when(F.col("rn") == 1, F.col("text")), F.when(F.col("rn") == 1, 1))
    second = F.max_by(F.when(F.col("rn") == 2, F.col("text")), F.when(F.col("rn") == 2, 1))
    return rows.groupBy("lead_id").agg(F.concat(first, F.coalesce(second, F.lit(""))).alias("digest"))


def note_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, one plain-text digest of its two latest human-written notes, newest first."""
    return note_digest_of(_notes(spark, base_dir))


# Reference SQL (DuckDB).
_CLEAN = r"""trim(regexp_replace(replace(replace(replace(replace(replace(note, '</p>', chr(10)), '</div>', chr(10)),
  '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '<[^>]+>', '', 'g'), ' ')"""

HTML_NOTE_TEXT_SQL = f"""
SELECT id, lead_id, {_CLEAN} AS text, CAST(length({_CLEAN}) AS INT) AS n_chars FROM notes
"""

LAST_TWO_NOTES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY id DESC) AS rn
           FROM notes WHERE is_deleted = 0)
SELECT lead_id,
  max(note) FILTER (WHERE rn = 1) AS last_note, max(created_at) FILTER (WHERE rn = 1) AS last_note_at,
  max(note) FILTER (WHERE rn = 2) AS before_last_note, max(created_at) FILTER (WHERE rn = 2) AS before_last_note_at
FROM r WHERE rn <= 2 GROUP BY lead_id
"""

NOTE_DIGEST_SQL = f"""
WITH r AS (SELECT lead_id, id, {_CLEAN} AS text FROM notes WHERE created_by_system = 0
           QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY id DESC) <= 2)
SELECT lead_id, string_agg(text, '' ORDER BY id DESC) AS digest FROM r GROUP BY lead_id
"""
