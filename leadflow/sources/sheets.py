"""Spreadsheet-style tables: a header row and all-text cells.

Sheets are read as text (never with schema inference); chosen columns are
then typed leniently, a bad cell becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sheet(spark: SparkSession, path: str, date_cols: list[str] = (), timestamp_cols: list[str] = (),
               date_format: str | None = None, timestamp_format: str | None = None) -> DataFrame:
    """Read a headered CSV as text and type the given columns, bad values -> NULL."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return type_sheet(df, date_cols, timestamp_cols, date_format, timestamp_format)


def type_sheet(df: DataFrame, date_cols=(), timestamp_cols=(), date_format: str | None = None,
               timestamp_format: str | None = None) -> DataFrame:
    out = df
    for c in timestamp_cols:
        parsed = (F.try_to_timestamp(F.col(c), F.lit(timestamp_format)) if timestamp_format
                  else F.col(c).try_cast("timestamp_ntz"))
        out = out.withColumn(c, parsed.cast("timestamp_ntz"))
    for c in date_cols:
        parsed = (F.to_date(F.try_to_timestamp(F.col(c), F.lit(date_format))) if date_format
                  else F.to_date(F.col(c).try_cast("timestamp_ntz")))
        out = out.withColumn(c, parsed)
    return out


#: Ways to write a date, in the order in which they are preferred.
DATE_FORMATS = ("y-M-d", "d/M/y", "M/d/y", "d-M-y", "d.M.y", "d MMM y")


def _as_date(c: str, pattern: str) -> Column:
    return F.to_date(F.try_to_timestamp(F.trim(F.col(f"`{c}`")), F.lit(pattern)))


def with_dates(sheet: DataFrame, columns: list[str], formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Text columns turned into dates, each by the one format that reads most of its cells.

    A single cell such as 01/02/2026 does not tell day from month, but its column does. If formats read equally
    many cells, the first of `formats` is taken. A cell that is no date in its column's format becomes NULL.
    """
    counts = sheet.agg(*[F.count(_as_date(c, f)).alias(f"{i}_{j}")
                         for i, c in enumerate(columns) for j, f in enumerate(formats)]).first()
    chosen = {}
    for i, c in enumerate(columns):
        read = [counts[f"{i}_{j}"] for j in range(len(formats))]
        chosen[c] = _as_date(c, formats[read.index(max(read))])
    return sheet.withColumns(chosen)
