"""Report summaries: trailing-window counts, shares of total, total rows, category order.

The input of these operators is already reduced to one row per category
(a handful of rows), so the whole-table windows used for column totals and
positions run on a tiny frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.timeutil import date_lit

# (name, days back from yesterday, days in the window)
TRAILING_WINDOWS = [("yesterday", 0, 1), ("last_7", 6, 7), ("last_30", 29, 30), ("last_90", 89, 90)]


def in_window(date_col: str, back: int, as_of) -> Column:
    """Whether a date lies in the window that ends yesterday (as_of - 1) and begins `back` days before."""
    y = F.date_sub(date_lit(as_of), 1)
    return F.coalesce(F.col(date_col).between(F.date_sub(y, back), y), F.lit(False))


def trailing_counts(base: DataFrame, category: str, date_col: str, as_of) -> DataFrame:
    """Per category, rows whose date falls in each trailing window ending yesterday (as_of - 1).

    `base` holds one row per counted entity, so a conditional count is the
    distinct count.
    """
    return base.groupBy(category).agg(*[
        F.count_if(in_window(date_col, back, as_of)).alias(name) for name, back, _ in TRAILING_WINDOWS])


def complete(counts: DataFrame, category: str, categories: list[str]) -> DataFrame:
    """Left-join counts onto a fixed category list; missing categories get zeros."""
    spark = counts.sparkSession
    full = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in categories])).alias(category))
    out = full.join(counts, category, "left")
    return out.na.fill(0, [n for n, _, _ in TRAILING_WINDOWS])


def share_text(count: Column, total: Column) -> Column:
    """count / total * 100 rounded half-even, as integer text with '%'; '0%' when total is 0."""
    pct = F.bround(count / total * 100, 0).cast("bigint").cast("string")
    return F.when(total == 0, F.lit("0%")).otherwise(F.concat(pct, F.lit("%")))


def with_shares_and_total(counts: DataFrame, category: str, sort_key: Column) -> DataFrame:
    """Add averages, shares, a 1-based sort_order by `sort_key`, and a final 'Total' row."""
    whole = Window.partitionBy()
    x = counts.withColumn("sort_order", F.row_number().over(Window.orderBy(sort_key)).cast("int"))
    cols = [F.col(category), F.col("sort_order")]
    for name, _, days in TRAILING_WINDOWS:
        c = F.col(name).cast("bigint")
        cols.append(c.alias(name))
        if days > 1:
            cols.append(F.bround(c / days, 0).cast("bigint").alias(f"{name}_avg"))
        cols.append(share_text(c, F.sum(c).over(whole)).alias(f"share_{name}"))
    body = x.select(*cols)
    total_cols = [F.lit("Total").alias(category), (F.count("*") + 1).cast("int").alias("sort_order")]
    for name, _, days in TRAILING_WINDOWS:
        total_cols.append(F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name))
        if days > 1:
            total_cols.append(F.coalesce(F.sum(f"{name}_avg"), F.lit(0)).cast("bigint").alias(f"{name}_avg"))
        total_cols.append(F.lit("100%").alias(f"share_{name}"))
    total = body.agg(*total_cols)
    return body.unionByName(total)


def term_sort_key(c: Column) -> Column:
    """Order of 'Term,Year' labels: by year, Spring before Fall; unparsable after; 'Others' last."""
    t = F.initcap(F.trim(c))
    term = F.split_part(t, F.lit(","), F.lit(1))
    year = F.split_part(t, F.lit(","), F.lit(2)).try_cast("int")
    parsable = term.isin("Spring", "Fall") & year.isNotNull()
    group = F.when(parsable, 0).when(c == "Others", 2).otherwise(1)
    term_rank = F.when(term == "Spring", 0).otherwise(1)
    return F.struct(group.alias("g"), F.when(parsable, year).alias("y"),
                    F.when(parsable, term_rank).alias("t"), c.alias("c"))


def many_with_shares_and_total(counts: DataFrame, summaries: list[str], sort_key: Column) -> DataFrame:
    """As with_shares_and_total, for all `summaries` at once: `counts` has a row for each summary and category.

    A summary without rows has its 'Total' row alone. The input is read once.
    """
    names = [name for name, _, _ in TRAILING_WINDOWS]
    # one row without a category for each summary makes sure that it has a total
    frame = counts.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in summaries])).alias("summary"), F.lit(None).cast("string").alias("category"),
        *[F.lit(0).cast("bigint").alias(n) for n in names])
    own = Window.partitionBy("summary")
    real = F.col("category").isNotNull()
    x = counts.select("summary", "category", *names).union(frame).withColumn(
        "sort_order", F.row_number().over(own.orderBy(real.desc(), sort_key)).cast("int"))
    columns = [F.col("sort_order")]
    for name, _, days in TRAILING_WINDOWS:
        columns.append(F.col(name))
        if days > 1:
            columns.append(F.bround(F.col(name) / days, 0).cast("bigint").alias(f"{name}_avg"))
        columns.append(share_text(F.col(name), F.sum(name).over(own)).alias(f"share_{name}"))
    x = x.select("summary", "category", *columns)
    # every row counts for itself and for the total, whose place is that of the row without a category: the last
    label = F.explode(F.when(real, F.array("category", F.lit(None))).otherwise(F.array(F.lit(None).cast("string"))))
    total = F.col("label").isNull()
    columns = [F.max("sort_order").alias("sort_order")]
    for name, _, days in TRAILING_WINDOWS:
        columns.append(F.sum(name).alias(name))
        if days > 1:
            columns.append(F.sum(f"{name}_avg").alias(f"{name}_avg"))
        columns.append(F.when(total, "100%").otherwise(F.max(f"share_{name}")).alias(f"share_{name}"))
    grouped = x.withColumn("label", label).groupBy("summary", "label").agg(*columns)
    return grouped.select("summary", F.coalesce("label", F.lit("Total")).alias("category"), *grouped.columns[2:])
