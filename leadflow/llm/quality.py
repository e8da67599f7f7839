"""Quality rules with risk-controlled cutoffs.

Each document gets a few signals (shares in thousandths: symbols, capitals,
repeated lines, repeated word windows, ...). A rule rejects documents whose
signal lies at or above a cutoff. Cutoffs are not chosen by hand: labelled
documents decide them, separately for each stratum (by default the language).

The rules of a stratum share one score, the worst of its rules. A signal scores
by how much likelier a labelled bad document reaches it than any document does,
so each step of the score stands for one cutoff per rule. The scores come from
all documents and the labelled bad ones. Which good documents carry a label has
no part in them, and those stay a fair sample to test on.

The steps are tested from the mildest to the strictest. A step passes while an
exact binomial test on the labelled good documents shows, at the corrected
level, that it rejects less than `max_false_share` of good documents; the first
failure ends the sequence, so the tests of one stratum need no correction among
themselves. Strata share the error level `error_level` equally (Bonferroni).
All passed steps hold at once, so the one that removes most labelled bad
documents, net of good ones lost, may be picked freely. With probability
1 - error_level every stratum loses less than `max_false_share` of its good
documents to the rules together. A stratum with too few labels to prove
anything gets no cutoff and loses nothing; with four strata, 86 labelled good
documents are enough.

The exact test: with n good documents of which k lie at or above the cutoff,
P(Binomial(n, p) <= k) <= level, which is the same as the exact
(Clopper-Pearson) upper bound of the false share being at most p.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from leadflow.llm.text_blocks import (SpanHasher, blocks, order_within_rows, packed_rows, run_hashes, runs,
                                      windows_inside, words)
from leadflow.session import ensure_checkpoint_dir, limit_batches
from leadflow.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_FALSE_SHARE = 0.05
ERROR_LEVEL = 0.05
#: This many bad documents must be caught for every good one lost.
GOOD_WEIGHT = 5.0
#: Steps of the score that the rules of a stratum share.
STEPS = 100
#: A signal that few documents reach is judged as if this share of all documents reached it too.
RARE_SHARE = 0.01
#: Cutoff tables up to this many strata are broadcast; larger ones join by key.
BROADCAST_STRATA = 10_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
COUNTS_TYPE = StructType([StructField(c, LongType()) for c in COUNTS])

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b"!?=_~^{}[]\\")] = True


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _count_earlier(keys: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their key with another one of the same row, and per row how many repeat an earlier one."""
    order = order_within_rows(keys, rows)
    same = np.zeros(len(keys), dtype=bool)
    same[1:] = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    earlier = np.bincount(rows[order][same], minlength=n_rows)
    shared = same.copy()
    shared[:-1] |= same[1:]
    found = np.zeros(len(keys), dtype=bool)
    found[order] = shared
    return found, earlier


def _block_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    starts, ends, first = words(data, offsets)
    hasher = SpanHasher(data)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    in_word = np.cumsum(inside[:-1]).astype(bool)

    # lines that hold a word: from the start of the line to its newline
    line_start, line_end, _ = runs(data != 10, offsets)
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_row = np.searchsorted(offsets, line_start, side="right") - 1
    _, dup_lines = _count_earlier(hasher(line_start, line_end), line_row, n)

    at, rows = windows_inside(first, WINDOW_WORDS)
    shared, _ = _count_earlier(run_hashes(hasher(starts, ends), WINDOW_WORDS)[at], rows, n)
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, at[shared], 1)
    np.add.at(cover, at[shared] + WINDOW_WORDS, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    return np.stack([
        np.diff(first),
        _per_row(in_word & ((data & 0xC0) != 0x80), offsets),
        _per_row(_SYMBOL[data], offsets),
        dup_lines,
        _per_row(repeated, first),
        np.bincount(line_row, minlength=n),
        _per_row(_CAPITAL[data], offsets),
        _per_row(_MARK[data], offsets),
    ]).astype(np.int64)


@F.arrow_udf(COUNTS_TYPE)
def text_counts(text: pa.Array) -> pa.Array:
    """The COUNTS of each whole text; a NULL text counts as empty."""
    found = [_block_counts(data, offsets) for _, data, offsets in blocks(text)]
    table = np.concatenate(found, axis=1) if found else np.zeros((len(COUNTS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(x) for x in table], names=list(COUNTS))


#: So declared, the counts are taken once for each row and not again for every condition on them.
text_counts = text_counts.asNondeterministic()


def _share(part: str, whole: str) -> Column:
    """Thousandths, between 0 and 1000."""
    return F.least(F.lit(1000), F.coalesce(F.floor(F.try_divide(F.lit(1000) * F.col(part), F.col(whole))), F.lit(0)))


def rules() -> dict[str, Column]:
    """Signal of each rule from the counts; higher is worse."""
    return {
        "symbols": _share("n_symbols", "word_chars"),
        "marks": _share("n_marks", "word_chars"),
        "capitals": _share("n_capitals", "word_chars"),
        "repeated_lines": _share("n_dup_lines", "n_lines"),
        "repeated_words": _share("n_repeat_words", "n_words"),
    }


def base_failed() -> Column:
    """Too short, or mostly repeating itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(Binomial(n, p) <= k), through the continued fraction of the incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1.0 - p
    flip = x > (a + 1) / (a + b + 2)
    if flip:
        a, b, x = b, a, p
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1.0 / max(1e-300, abs(1.0 - (a + b) * x / (a + 1))) * (1 if 1.0 - (a + b) * x / (a + 1) >= 0 else -1)
    value = d
    for m in range(1, 100_000):
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 / (1.0 + step * d or 1e-300)
            c = 1.0 + step / c or 1e-300
            value *= c * d
        if abs(c * d - 1.0) < 1e-13:
            break
    return 1.0 - front * value if flip else front * value


def choose_cutoff(good: np.ndarray, bad: np.ndarray, max_share: float, level: float) -> int | None:
    """Cutoff for one score from its histograms of labelled documents (index = score), or None."""
    n, lost, caught, best, pick = int(good.sum()), 0, 0, 0.0, None
    for cutoff in range(len(good) - 1, 0, -1):
        lost += int(good[cutoff])
        caught += int(bad[cutoff])
        if not (good[cutoff] or bad[cutoff]) and pick is not None:
            continue
        if n == 0 or binomial_tail(lost, n, max_share) > level:
            break
        if caught - GOOD_WEIGHT * lost > best:
            best, pick = caught - GOOD_WEIGHT * lost, cutoff
    if pick is None:
        return None
    # between the last good and the first bad score, stand in the middle of the empty gap
    below = pick - 1
    while below > 0 and not (good[below] or bad[below]):
        below -= 1
    return (pick + below + 1 + 1) // 2


def score_steps(seen: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Signal from which each rule reaches each step of the score (rules x STEPS), 1001 where it never does.

    Both histograms are rules x signals: all documents, and the labelled bad ones.
    """
    reach, caught = (np.cumsum(h[:, ::-1], axis=1)[:, ::-1] for h in (seen, bad))
    lift = caught / np.maximum(reach + RARE_SHARE * reach[:, :1], 1)
    lift[:, 0] = 0  # every document reaches signal 0
    score = np.maximum.accumulate(lift, axis=1)
    if not score.any():
        return np.full((len(seen), STEPS), seen.shape[1])
    steps = np.arange(1, STEPS + 1) / STEPS
    return np.stack([np.searchsorted(s, steps) for s in score / score.max()])


def _with_stratum(rows: DataFrame, table: DataFrame, stratum: str) -> DataFrame:
    """`rows` left-joined to a table with one row per `_stratum`; NULL meets NULL."""
    if table.count() <= BROADCAST_STRATA:
        table = F.broadcast(table)
    return rows.join(table, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")


def fit_cutoffs(counted: DataFrame, stratum: str = "lang", label: str = "quality",
                max_false_share: float = MAX_FALSE_SHARE, error_level: float = ERROR_LEVEL) -> DataFrame:
    """(stratum, one cutoff column per rule) from rows that carry the COUNTS; label 1 is good, 0 bad, NULL unknown.

    Rows that fail the base rules take no part: the cutoffs only judge what those leave.
    The rows are counted per stratum, rule and signal before anything meets in one task.
    A NULL stratum is a stratum of its own.
    """
    names = list(rules())
    ensure_checkpoint_dir(counted.sparkSession)
    rows = counted.where(~base_failed()).select(
        F.col(stratum).alias("stratum"), F.when(F.col(label).isin(0, 1), F.col(label).cast("int")).alias("label"),
        F.array(*[value.cast("int") for value in rules().values()]).alias("signals")).checkpoint()
    histograms = rows.select("stratum", "label", F.posexplode("signals").alias("rule", "signal")).groupBy(
        "stratum", "rule", "signal").agg(F.count("*").alias("seen"), F.count_if(F.col("label") == 0).alias("bad"))
    kind = dict(rows.dtypes)["stratum"]

    def score(group: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((2, len(names), 1001))
        table[:, group["rule"], group["signal"]] = group[["seen", "bad"]].to_numpy().T
        return pd.DataFrame({"_stratum": group["stratum"].iloc[:1], "_steps": [score_steps(*table).tolist()]})

    # without a labelled bad document there is nothing to catch and nothing to test
    tested = rows.where("label = 0").select(F.col("stratum").alias("_tested")).distinct()
    scores = histograms.join(tested, F.col("stratum").eqNullSafe(F.col("_tested")), "left_semi").groupBy(
        "stratum").applyInPandas(score, f"_stratum {kind}, _steps array<array<int>>").checkpoint()
    level = error_level / max(1, scores.count())

    reached = F.array_max(F.zip_with("signals", "_steps", lambda signal, steps: F.size(
        F.filter(steps, lambda first: first <= signal))))
    labelled = _with_stratum(rows.where("label IS NOT NULL"), scores, "stratum").where("_steps IS NOT NULL").groupBy(
        "stratum", reached.alias("score")).agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))

    def pick(group: pd.DataFrame) -> pd.DataFrame:
        good, bad = (np.bincount(group["score"], group[x], minlength=STEPS + 1) for x in ("good", "bad"))
        step = choose_cutoff(good, bad, max_false_share, level)
        return pd.DataFrame({"stratum": group["stratum"].iloc[:1], "step": pd.array([step], "Int64")})

    picked = labelled.groupBy("stratum").applyInPandas(pick, f"stratum {kind}, step int")
    return _with_stratum(picked, scores, "stratum").select("stratum", *[
        F.get(F.get("_steps", F.lit(i)), F.col("step") - 1).cast("long").alias(name) for i, name in enumerate(names)])


def judge(counted: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add base_failed, `failed_rules` (names) and `kept` to rows that carry the COUNTS."""
    names = list(rules())
    joined = _with_stratum(counted, cutoffs.checkpoint().select(
        F.col("stratum").alias("_stratum"), F.struct(*names).alias("_cutoffs")), stratum)
    failed = F.array_compact(F.array(*[
        F.when(value >= F.col(f"_cutoffs.{name}"), F.lit(name)) for name, value in rules().items()]))
    return (joined.withColumn("base_failed", base_failed()).withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("_stratum", "_cutoffs"))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the COUNTS of its text as columns; columns of those names are replaced."""
    return (docs.drop(*COUNTS).withColumn("_counts", text_counts(F.col(text)))
            .select("*", *[F.col(f"_counts.{c}").alias(c) for c in COUNTS]).drop("_counts"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the quality rules for every document, cutoffs fitted on the labelled ones per language.

    An empty or NULL text has no words and fails the base rules.
    """
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    counted = with_counts(docs).drop("text").checkpoint()
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    verdict = judge(counted, fit_cutoffs(counted.join(labels, "doc_id", "left")))
    return verdict.select("doc_id", *COUNTS[:5], "base_failed", "kept", "failed_rules", "lang")


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The rows of `docs` that the quality rules keep, in all their columns."""
    ensure_checkpoint_dir(spark)
    limit_batches(spark)
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    labelled = with_counts(docs.select("doc_id", "lang", "text")).drop("text").join(labels, "doc_id", "left")
    counted = with_counts(packed_rows(docs, "lang"), "_row.text")  # each text travels once
    return judge(counted, fit_cutoffs(labelled)).where("kept").select("_row.*")
