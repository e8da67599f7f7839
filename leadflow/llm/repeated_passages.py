"""Removal of passages that occur more than once, to the byte.

Every byte covered by a 200-byte string that also starts anywhere else, in the
same or another document, is removed. The strings are judged on the texts as
given, so all copies of a passage go.

A suffix array finds all repeats within one shard. To make shards see the
repeats of the whole corpus, windows travel by content: the smallest
fingerprint among a window's 32-byte strings is its anchor, equal windows have
equal anchors, and neighbouring windows mostly share one. So

1.  each text is cut into segments of windows with a common anchor;
2.  segments whose anchor occurs only once in the corpus, inside the segment
    too, hold no repeat and leave here; segments with equal bytes collapse to one row with a count;
3.  the distinct segments of an anchor meet in one shard, whose suffix array
    is built by induced sorting, and permuted common prefixes of 200 bytes or
    more mark the windows that occur in more than one segment;
4.  an anchor with more distinct segments than a shard holds, as under a
    passage that many documents continue in their own words, is spread over
    tasks by window: equal windows meet by their fingerprint;
5.  the marked windows of each document are joined into spans and cut out.

Spans may begin or end inside a character; the remaining bytes are returned
exactly, and as text with the torn characters left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from leadflow.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from leadflow.llm.text_blocks import SpanHasher, blocks, packed_rows, with_text
from leadflow.session import ensure_checkpoint_dir, limit_batches
from leadflow.sources.tables import read_table

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
WINDOW_GRAMS = REPEAT_BYTES - ANCHOR_BYTES + 1
#: Bytes of distinct segments that one suffix array indexes, about.
SHARD_BYTES = 2 << 20
#: Spans are broadcast to the scan that applies them up to this many numbers in all.
BROADCAST_NUMBERS = 2_000_000

SEGMENT = StructType([StructField("anchor", LongType()), StructField("print", LongType()),
                      StructField("start", IntegerType()), StructField("windows", IntegerType()),
                      StructField("twice", BooleanType())])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values."""
    n = len(values)
    rows = -(-n // width)
    grid = np.full(rows * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    grid[:n] = values
    grid = grid.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _block_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, anchor, print, start in the row, windows, anchor occurs twice) of every segment of a block."""
    n = len(data)
    if n < REPEAT_BYTES:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hasher = SpanHasher(data)
    grams = hasher(np.arange(n - ANCHOR_BYTES + 1), np.arange(ANCHOR_BYTES, n + 1))
    # the place rides in the low bits: the leftmost and the rightmost smallest string of each window
    mask = np.uint64((1 << n.bit_length()) - 1)
    place = np.arange(len(grams), dtype=np.uint64)
    left = (sliding_minimum((grams & ~mask) | place, WINDOW_GRAMS) & mask).astype(np.int64)
    right = (~sliding_minimum((grams & ~mask) | (place ^ mask), WINDOW_GRAMS) & mask).astype(np.int64)
    anchor = grams[left]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + REPEAT_BYTES <= offsets[1:][row]
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    # windows that would leave their text come last in each row and form runs of their own
    new[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(anchor)))
    twice = left[first] != right[first + windows - 1]
    use = inside[first]
    first, windows, twice = first[use], windows[use], twice[use]
    return (row[first], anchor[first], hasher(first, first + windows + REPEAT_BYTES - 1),
            first - offsets[:-1][row[first]], windows, twice)


@F.arrow_udf(ArrayType(SEGMENT))
def segments(text: pa.Array) -> pa.Array:
    """The segments of each whole text; texts under 200 bytes have none."""
    parts = [(np.zeros(0, np.int64),) * 6]
    for at, data, offsets in blocks(text):
        row, *rest = _block_segments(data, offsets)
        parts.append((row + at, *rest))
    row, anchor, prints, start, windows, twice = (np.concatenate(x) for x in zip(*parts, strict=True))
    values = pa.StructArray.from_arrays(
        [pa.array(anchor.astype(np.uint64).view(np.int64)), pa.array(prints.astype(np.uint64).view(np.int64)),
         pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
         pa.array(twice.astype(bool))], names=SEGMENT.names)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(text) + 1)).astype(np.int32)), values)


SHARD_RESULT = StructType([StructField("id", LongType()), StructField("start", IntegerType()),
                           StructField("windows", IntegerType())])


def repeated_in_shard(table: pa.Table) -> pa.Table:
    """Runs of windows of one shard's segments (id, start, bytes) that occur in another segment too."""
    pieces = table["bytes"].combine_chunks().cast(pa.large_binary())
    ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
    lengths = np.diff(np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1])
    # a 1 ends every segment and a single 0 ends the text; text bytes move up by two to stay above both
    joined = np.frombuffer(b"\xff".join(pieces.to_pylist()) + b"\xff\x00", np.uint8)
    text = joined.astype(np.int16) + 2
    at = np.cumsum(lengths + 1) - lengths - 1
    text[at + lengths], text[-1] = 1, 0
    # UTF-8 never holds the bytes from 0xFE on, so the raised values still fit a byte
    text = text.astype(np.uint8)
    array = suffix_array(text)
    before, common = permuted_common_prefixes(text, array)
    long = common >= REPEAT_BYTES
    long[before[long]] = True
    inside = np.zeros(len(text) + 1, dtype=np.int8)
    inside[at] += 1
    inside[at + lengths - REPEAT_BYTES + 1] -= 1
    marked = long & (np.cumsum(inside[:-1]) > 0)
    edges = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.searchsorted(at, first, side="right") - 1
    return pa.table(
        [pa.array(ids[piece]), pa.array((starts[piece] + first - at[piece]).astype(np.int32)),
         pa.array((last - first).astype(np.int32))], names=SHARD_RESULT.names)


@F.arrow_udf(ArrayType(LongType()))
def window_prints(segment: pa.Array) -> pa.Array:
    """Fingerprints of all windows of each segment, in order."""
    prints, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, data, offsets in blocks(segment):
        n = np.diff(offsets) - REPEAT_BYTES + 1
        at = np.arange(int(n.sum())) + np.repeat(offsets[:-1] - (np.cumsum(n) - n), n)
        prints.append(SpanHasher(data)(at, at + REPEAT_BYTES))
        counts.append(n)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)),
                                    pa.array(np.concatenate(prints).view(np.int64)))


def repeated_by_print(pieces: DataFrame) -> DataFrame:
    """As repeated_in_shard() for all `pieces` (id, start, anchor, bytes), one row for each window."""
    windows = pieces.select("id", "start", "anchor", "bytes").checkpoint().select(
        "id", "start", "anchor", F.posexplode(window_prints("bytes")).alias("at", "print"))
    again = windows.groupBy("anchor", "print").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", "print").checkpoint()
    if 2 * again.count() <= BROADCAST_NUMBERS:
        again = F.broadcast(again)
    return windows.join(again, ["anchor", "print"], "left_semi").select(
        "id", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("windows"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(id, start, windows): runs of 200-byte windows that also start elsewhere, for (id, text) rows with unique ids."""
    cut = texts.select("id", F.explode(segments("text")).alias("s")).select("id", "s.*")
    anchors = cut.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where(
        "n > 1 OR twice").select("anchor")
    shared = cut.join(anchors, "anchor").checkpoint()
    distinct = shared.groupBy("anchor", "print", "windows").agg(
        F.count("*").alias("n"), F.max("twice").alias("twice"), F.min(F.struct("id", "start")).alias("at")).checkpoint()

    copied = distinct.where("n > 1").select("anchor", "print", "windows")
    whole = shared.join(copied, ["anchor", "print", "windows"], "left_semi").select("id", "start", "windows")

    # an anchor left with one distinct segment, seen once in it, has nothing to be compared with
    bytes_ = F.col("windows") + REPEAT_BYTES
    open_ = distinct.groupBy("anchor").agg(
        F.count("*").alias("n"), F.max("twice").alias("twice"), F.sum(bytes_).alias("size")).where(
        "n > 1 OR twice").select("anchor", (F.col("size") > SHARD_BYTES).alias("wide"))
    wanted = distinct.join(open_, "anchor").select(
        F.col("at.id").alias("id"), F.col("at.start").alias("start"), "anchor", "windows", "wide").checkpoint()
    size, any_wide = wanted.agg(F.sum(F.when(~F.col("wide"), bytes_)), F.max("wide")).first()
    shards = max(1, math.ceil((size or 0) / SHARD_BYTES))
    pieces = texts.join(wanted, "id").select(
        "id", "start", "anchor", "wide", F.pmod(F.xxhash64("anchor"), F.lit(shards)).cast("int").alias("shard"),
        F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("windows") + REPEAT_BYTES - 1).alias("bytes"))
    found = pieces.where(~F.col("wide")).select("id", "start", "shard", "bytes").groupBy("shard").applyInArrow(
        repeated_in_shard, SHARD_RESULT)
    found = whole.union(found)
    return found.union(repeated_by_print(pieces.where("wide"))) if any_wide else found


@F.arrow_udf(ArrayType(IntegerType()))
def merged_spans(starts: pa.Array, windows: pa.Array) -> pa.Array:
    """Byte ranges covered by the windows that begin in each run, as start, end, start, end, ... in order."""
    out = []
    for first, length in zip(starts.to_pylist(), windows.to_pylist(), strict=True):
        order = np.argsort(first)
        start = np.array(first)[order]
        end = np.maximum.accumulate(start + np.array(length)[order] + REPEAT_BYTES - 1)
        new = np.append(True, start[1:] > end[:-1])
        last = np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)
        out.append(np.stack([start[new], end[last]], axis=1).ravel().astype(np.int32))
    return pa.array(out, pa.list_(pa.int32()))


def spans_by_document(windows: DataFrame) -> DataFrame:
    """(id, spans): the byte ranges to remove; the gathered lists are bounded by the document's own length."""
    return windows.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows")
                                     ).select("id", merged_spans("starts", "windows").alias("spans"))


CUT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                  StructField("n_spans", LongType()), StructField("kept_bytes", BinaryType())])


def _cut_out(value: bytes, spans: list[int] | None) -> tuple[int, int, int, bytes]:
    if not spans:
        return len(value), 0, 0, value
    edges = [0, *spans, len(value)]
    kept = b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return len(value), len(value) - len(kept), len(spans) // 2, kept


@F.arrow_udf(CUT)
def without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, in bytes, with sizes and the number of maximal spans removed."""
    values = text.cast(pa.binary()).fill_null(b"").to_pylist()
    columns = zip(*map(_cut_out, values, spans.to_pylist()), strict=True) if values else [[]] * 4
    return pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(
        columns, [pa.int64()] * 3 + [pa.binary()], strict=True)], names=CUT.names)


@F.arrow_udf(StringType())
def whole_characters(value: pa.Array) -> pa.Array:
    """Bytes as text, without characters that a cut tore apart."""
    return pa.array([None if v is None else v.decode("utf-8", "ignore") for v in value.to_pylist()], pa.string())


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` plus `cut`: n_bytes, n_removed, n_spans and kept_bytes of each text.

    A NULL or empty text has nothing to remove. Rows that share an id are joined by it: give rows distinct ids.
    Rows with a NULL id are never changed and are not compared with others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    spans = spans_by_document(repeated_windows(texts)).checkpoint()
    if (spans.agg(F.sum(F.size("spans") + 2)).first()[0] or 0) <= BROADCAST_NUMBERS:
        spans = F.broadcast(spans)
    spans = spans.select(F.col("id").alias("_id"), F.col("spans").alias("_spans"))
    return docs.join(spans, F.col(id_col) == F.col("_id"), "left").withColumn(
        "cut", without_spans(F.col(text_col), F.col("_spans"))).drop("_id", "_spans")


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and spans, and the digest of what is left."""
    cut = cut_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
                      F.sha2("cut.kept_bytes", 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """`docs` with every passage that repeats cut out of its text; no row goes. A NULL text stays NULL."""
    limit_batches(spark)
    cut = cut_repeated_passages(packed_rows(docs, "doc_id", "text"))
    changed = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept_bytes"))  # other texts are not sent to the function
    text = F.when(F.col("text").isNull() | (F.col("cut.n_removed") == 0), F.col("text")).otherwise(
        whole_characters(changed))
    return cut.select(with_text(text, docs).alias("_row")).select("_row.*")
