"""Groups of spelling variants: frequent words that differ by one letter from a much more frequent one.

Two words one edit apart have nearly the same letters. Written as vectors of
letter counts, their squared distance is 1 (a letter more or less) or 2 (a
letter replaced), and one matrix product gives that distance for whole blocks
of words: |a|^2 + |b|^2 - 2ab. Only the few pairs at a distance of at most 2 are
compared letter by letter.

Blocks hold words of one length, and a block meets those of the same and of the
next length. Lengths alone would make blocks that grow with the vocabulary, so
they are divided by how many letters come from each of four parts of the
alphabet: one edit changes these numbers by one letter, which leaves eleven
blocks to compare with. Large blocks are cut into pieces. No task returns pairs,
only what each word needs to know about its near words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

MIN_LETTERS, MIN_COUNT = 6, 5
#: A word takes the form of a near word that is at least this many times as frequent.
FORM_RATIO = 5
#: One in so many (document, word) pairs loses a letter, which seeds the corpus with known variants.
DROP_EVERY = 199
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = 4
BLOCK_WORDS, BLOCK_PARTNERS = 8_192, 200_000
#: Entries of one matrix product.
TILE = 1 << 22
SLICE_CHARS = 1 << 20

_RUNS = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")
_GAP = re.compile("[^a-zÀ-ÿ]")
_COLUMN = np.full(256, -1)
_COLUMN[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))


def _slices(text: str) -> Iterator[str]:
    """The text in parts of about SLICE_CHARS characters that cut no word."""
    at = 0
    while len(text) - at > SLICE_CHARS:
        gap = _GAP.search(text, at + SLICE_CHARS)
        if gap is None:
            break
        yield text[at:gap.start()]
        at = gap.start()
    yield text[at:]


def _count_words(batches: Iterator[pa.RecordBatch], drop_every: int) -> Iterator[pa.RecordBatch]:
    total: Counter[str] = Counter()

    def found() -> pa.RecordBatch:
        rows = pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                               names=["word", "n"])
        total.clear()
        return rows

    for batch in batches:
        for name, text in zip(*batch.columns, strict=True):
            data = text.as_buffer()
            if data is None:
                continue
            prefix = crc32(f"{'' if name.as_py() is None else name.as_py()}:".encode())
            own: Counter[str] = Counter()
            for part in _slices(data.to_pybytes().lower().decode()):  # bytes: only A-Z become lower case
                own.update(_RUNS.findall(part))
            for word, n in own.items():
                mark = crc32(word.encode(), prefix)
                if drop_every and mark % drop_every == 0:
                    at = mark % len(word)
                    word = word[:at] + word[at + 1:]
                    if len(word) < MIN_LETTERS:
                        continue
                total[word] += n
            if len(total) > 200_000:
                yield found()
    yield found()


def vocabulary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               drop_every: int = DROP_EVERY) -> DataFrame:
    """(word, n) of every run of Latin letters with at least MIN_LETTERS letters and MIN_COUNT occurrences.

    A-Z count as a-z; other letters stay as they are. A NULL text has no words, a NULL id reads as empty.
    `drop_every` = 0 counts the words as written.
    """
    return (docs.select(id_col, text_col)
            .mapInArrow(lambda batches: _count_words(batches, drop_every), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    rows, width = codes.shape
    cell = np.arange(rows)[:, None] * len(LETTERS) + _COLUMN[codes]
    counts = np.bincount(cell.ravel(), minlength=rows * len(LETTERS)).reshape(rows, -1)
    # products of long words pass the whole numbers that 32 bits hold exactly
    return counts.astype(np.float32 if width < 2_000 else np.float64)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether paired rows of letters differ by exactly one replaced letter or, if `long` is wider, one more letter."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(axis=1) == 1
    same_before = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    same_after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_before + same_after >= width


def near_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of words one edit apart. Words are rows of letter codes; `right` is as wide or one letter wider."""
    if not len(left) or not len(right):
        return
    a, b = _letter_counts(left), _letter_counts(right)
    one = np.ones((len(a), 1), a.dtype)
    # (a, -|a|^2/2, 1) . (b, 1, -|b|^2/2) is minus half the squared distance
    a = np.hstack([a, -(a * a).sum(axis=1, keepdims=True) / 2, one])
    b = np.hstack([b, np.ones((len(b), 1), b.dtype), -(b * b).sum(axis=1, keepdims=True) / 2])
    step = max(1, TILE // len(a))
    for at in range(0, len(b), step):
        close = np.flatnonzero((a @ b[at:at + step].T).ravel() >= -1)
        i, j = np.divmod(close, min(step, len(b) - at))
        part = max(1, TILE // left.shape[1])
        for k in range(0, len(close), part):
            x, y = i[k:k + part], j[k:k + part] + at
            near = _one_edit(left[x], right[y])
            yield x[near], y[near]


def _codes(words: pa.Array) -> np.ndarray:
    """Letter codes of words of equal length, one row each."""
    joined = "".join(words.to_pylist()).encode("latin-1")
    return np.frombuffer(joined, np.uint8).reshape(len(words), -1) if len(words) else np.zeros((0, 1), np.uint8)


HOME, SAME_BLOCK, OTHER_BLOCK = 0, 1, 2


def _compare_block(rows: pa.Table) -> pa.Table:
    """Near words of one block (role HOME) among themselves and the partners sent to it."""
    # in this order, the first near word of a word is its best
    rows = rows.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    role = rows["role"].to_numpy()
    length = pc.utf8_length(rows["word"]).to_numpy()
    near, best = np.zeros(len(role), np.int64), np.full(len(role), len(role))
    home = np.flatnonzero(role == HOME)
    if len(home):
        words = rows["word"].combine_chunks()
        codes = _codes(words.take(pa.array(home)))
        for kind in (SAME_BLOCK, OTHER_BLOCK):
            for more in (0, 1):
                partner = np.flatnonzero((role == kind) & (length == codes.shape[1] + more))
                for i, j in near_pairs(codes, _codes(words.take(pa.array(partner)))):
                    i, j = home[i], partner[j]
                    near += np.bincount(i, minlength=len(near))
                    np.minimum.at(best, i, j)
                    if kind == OTHER_BLOCK:  # pairs within a block are seen from both sides
                        near += np.bincount(j, minlength=len(near))
                        np.minimum.at(best, j, i)
    found = np.flatnonzero(near)
    form = rows.take(pa.array(best[found]))
    return pa.table([rows["word"].take(pa.array(found)), pa.array(near[found]), form["n"], form["word"]],
                    names=["word", "n_near", "near_n", "near_word"])


def _block(word: Column) -> Column:
    """How many letters of a word come from each part of the alphabet."""
    parts = [LETTERS[i::PARTS] for i in range(PARTS)]
    return F.array(*[F.length(word) - F.length(F.translate(word, part, "")) for part in parts])


def _partner_blocks(block: Column) -> Column:
    """Blocks that compare a word of `block` with their own: itself, and those one edit away in one direction.

    These have a letter less in one part, or a letter less in one part and one more in a later part. So
    of two blocks that are one edit apart exactly one receives the words of the other.
    """
    def moved(less: int, more: int | None) -> Column:
        return F.array(*[block[i] - int(i == less) + int(i == more) for i in range(PARTS)])

    return F.array(block, *[moved(i, None) for i in range(PARTS)],
                   *[moved(i, j) for i in range(PARTS) for j in range(i + 1, PARTS)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near_word): number of words one edit away, and the most frequent of them with its count.

    `words` holds distinct words of LETTERS with their count n. Words without a near word are left out.
    """
    spark = words.sparkSession
    words = words.select("word", "n", _block(F.col("word")).alias("own"))
    sent = words.select("word", "n", "own", F.explode(_partner_blocks(F.col("own"))).alias("block"))
    size = F.count_if(F.col("own") == F.col("block"))
    blocks = sent.groupBy("block").agg(
        F.ceil(size / BLOCK_WORDS).cast("int").alias("pieces"),
        F.ceil(F.count("*") / BLOCK_PARTNERS).cast("int").alias("shares")).where("pieces > 0")
    piece, share = F.pmod(F.xxhash64("word"), F.col("pieces")), F.pmod(F.hash("word"), F.col("shares"))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns = ["block", "piece", "share", "role", "word", "n"]
    home = (words.withColumnRenamed("own", "block").join(blocks, "block").withColumn("role", F.lit(HOME))
            .withColumn("piece", piece.cast("int")).withColumn("share", every("shares")))
    partners = (sent.join(blocks, "block")
                .withColumn("role", F.when(F.col("own") == F.col("block"), SAME_BLOCK).otherwise(OTHER_BLOCK))
                .withColumn("piece", every("pieces")).withColumn("share", share.cast("int")))
    tasks = home.select(columns).union(partners.select(columns))
    # the work of a block is far larger than its bytes, so its partitions must not be merged
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = tasks.repartition(spread, "block", "piece", "share").groupBy("block", "piece", "share").applyInArrow(
        _compare_block, "word string, n_near long, near_n long, near_word string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("less"), "near_word")).alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near_word").alias("near_word"))


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with their count.

    `form` is the most frequent near word (ties: the first in code-point order), if it occurs at least
    `ratio` times as often as the word; else NULL. `root` follows the forms to the last one. An empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.checkpoint()
    formed = words.join(near_words(words), "word", "left")
    has_form = F.col("near_n") >= ratio * F.col("n")
    formed = formed.select("word", F.when(has_form, F.col("near_word")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(has_form, F.col("near_n")).alias("form_n")).checkpoint()

    # each step multiplies the count by the ratio, so chains are short; every pass doubles the steps taken
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = int(math.log(most / least, ratio)) + 1 if most else 0
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(max(0, steps - 1).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the frequent words of all documents, some of which lose a letter first."""
    return group_variants(vocabulary(read_table(spark, base_dir, "documents")))
