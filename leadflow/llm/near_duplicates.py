"""Near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

A document is the set of its 5-word shingles. Two documents are linked when
their Jaccard similarity is at least 75 %, and groups are the connected
components of the links.

1.  Documents with equal sets collapse to one representative (smallest id),
    so thousands of copies cost one row from here on.
2.  128 MinHash values per representative form 32 bands of 4. A pair at 75 %
    shares a band with probability 1 - 5e-6, a closer pair all but surely.
3.  The same 128 samples are folded into an odd sketch: 512 bits, each sample
    flipping one. The XOR of two sketches counts the samples on which two
    documents differ, which is precise just where similarity is high. A pair
    whose XOR has more than `MAX_SKETCH_BITS` ones is 6 standard deviations
    away from 75 % and is dropped without reading its texts.
4.  Links are confirmed on the full shingle sets of both whole texts.

A band shared by very many documents never becomes all pairs. First every
member is compared with the band's smallest member only, which joins true
copies into components. Then only members that are still in different
components are compared with each other, inside the join and in the first band
that two of them share. Such documents can be many and just below 75 %, so
they get a second, eight times larger odd sketch, of 1,024 samples, that tells
them apart. No candidate between different components is skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from leadflow.llm.text_blocks import (SpanHasher, blocks, fold_ascii_case, order_within_rows, run_hashes, scramble,
                                      windows_inside, words)
from leadflow.operators.graph import connected_components
from leadflow.session import ensure_checkpoint_dir, limit_batches
from leadflow.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 8
#: Expected XOR count at 75 % is 57 of 512 with a standard deviation of 9.
MAX_SKETCH_BITS = 111
#: The large sketch expects 453 of 4,096 at 75 %, with a standard deviation of 24; again 5 or more are allowed for.
LARGE_SAMPLES, MAX_LARGE_BITS = 1024, 580
#: Up to this many document ids (8 bytes each) are broadcast to pick texts out of a scan.
BROADCAST_IDS = 1_000_000
#: Texts of up to this many bytes in all are broadcast to the pairs that compare them.
BROADCAST_BYTES = 16 << 20

_SEEDS = scramble(np.arange(1, 2 * LARGE_SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FACTORS, SHIFTS = _SEEDS[:LARGE_SAMPLES] | np.uint64(1), _SEEDS[LARGE_SAMPLES:]

FEATURES_TYPE = StructType([
    StructField("n_shingles", LongType()), StructField("set_a", LongType()), StructField("set_b", LongType()),
    StructField("bands", ArrayType(LongType())), StructField("sketch", ArrayType(LongType()))])


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each row, ascending, row after row, and the rows' bounds.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    starts, ends, first = words(data, offsets)
    hashes = SpanHasher(fold_ascii_case(data))(starts, ends)
    at, rows = windows_inside(first, SHINGLE_WORDS)
    found = run_hashes(hashes, SHINGLE_WORDS)[at]
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = [run_hashes(hashes[first[r]:first[r + 1]], int(counts[r]))[0] ^ np.uint64(counts[r]) for r in short]
    found = np.concatenate([found, np.array(whole, dtype=np.uint64)])
    rows = np.concatenate([rows, short])
    order = order_within_rows(found, rows)
    found, rows = found[order], rows[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    found, rows = found[new], rows[new]
    return found, np.searchsorted(rows, np.arange(len(offsets)))


def min_hashes(sets: np.ndarray, bounds: np.ndarray, count: int = SAMPLES) -> np.ndarray:
    """(row, sample) MinHash values; every row must hold a shingle."""
    out = np.empty((len(bounds) - 1, count), dtype=np.uint64)
    for i in range(count):
        out[:, i] = np.minimum.reduceat((sets ^ SHIFTS[i]) * FACTORS[i], bounds[:-1])
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """(row, word) parity bitmaps of the numbered samples, with four bits for each sample."""
    n, count = samples.shape
    size = 4 * count
    bit = (scramble(samples + SHIFTS[None, :count]) >> np.uint64(65 - size.bit_length())).astype(np.int64)
    flips = np.bincount((np.arange(n)[:, None] * size + bit).ravel(), minlength=n * size) & 1
    return np.packbits(flips.astype(np.uint8).reshape(n, size), axis=1).view(np.uint64)


def _lists(table: np.ndarray) -> pa.Array:
    n, width = table.shape
    flat = pa.array(np.ascontiguousarray(table).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), flat)


@F.arrow_udf(FEATURES_TYPE)
def set_features(text: pa.Array) -> pa.Array:
    """Set size, 128-bit set fingerprint, band keys and odd sketch of each whole text."""
    sizes, prints, bands, sketches = [], [], [], []
    for _, data, offsets in blocks(text):
        sets, bounds = shingle_sets(data, offsets)
        n = len(offsets) - 1
        size = np.diff(bounds)
        some = np.flatnonzero(size)
        sums = np.zeros((n, 2), dtype=np.uint64)
        keys = np.zeros((n, BANDS), dtype=np.uint64)
        sketch = np.zeros((n, SKETCH_WORDS), dtype=np.uint64)
        if len(some):
            edges = np.append(bounds[some], bounds[-1])
            sums[some, 0] = np.add.reduceat(scramble(sets), edges[:-1])
            sums[some, 1] = np.add.reduceat(scramble(sets ^ SHIFTS[0]), edges[:-1])
            samples = min_hashes(sets, edges)
            sketch[some] = odd_sketches(samples)
            band = np.zeros((len(some), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_ROWS):
                band = scramble(band * np.uint64(0xD6E8FEB86659FD93) + samples[:, i::BAND_ROWS])
            keys[some] = band
        sizes.append(size), prints.append(sums), bands.append(keys), sketches.append(sketch)
    if not sizes:
        return pa.array([], FEATURES_ARROW)
    prints = np.concatenate(prints).view(np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(sizes)), pa.array(np.ascontiguousarray(prints[:, 0])),
         pa.array(np.ascontiguousarray(prints[:, 1])), _lists(np.concatenate(bands)), _lists(np.concatenate(sketches))],
        names=FEATURES_TYPE.names)


@F.arrow_udf(ArrayType(LongType()))
def large_sketch(text: pa.Array) -> pa.Array:
    """Odd sketch of LARGE_SAMPLES samples of each text, which must hold a word."""
    found = [odd_sketches(min_hashes(*shingle_sets(data, offsets), LARGE_SAMPLES)) for _, data, offsets in blocks(text)]
    return _lists(np.concatenate(found) if found else np.zeros((0, LARGE_SAMPLES // 16), np.uint64))


FEATURES_ARROW = pa.struct([("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                            ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])


@F.arrow_udf(LongType())
def shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Size of the intersection of two texts' shingle sets; a text repeated in a batch is cut up once."""
    def sets(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        coded = column.fill_null("").dictionary_encode()
        found = []
        for _, data, offsets in blocks(coded.dictionary):
            flat, bounds = shingle_sets(data, offsets)
            found += [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return found, coded.indices.to_numpy(zero_copy_only=False)

    (a, ia), (b, ib) = sets(left), sets(right)
    return pa.array([len(np.intersect1d(a[i], b[j], assume_unique=True)) for i, j in zip(ia, ib, strict=True)],
                    pa.int64())


def sketch_distance(a: str, b: str, words_: int = SKETCH_WORDS) -> Column:
    """Number of bits in which two sketches differ."""
    return sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(words_)), F.lit(0))


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) rows of the given ids: picked out of the scan when the ids are few, else by a shuffle."""
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def confirmed(pairs: DataFrame, reps: DataFrame, texts: DataFrame) -> DataFrame:
    """The (a, b) pairs whose full shingle sets are similar enough."""
    sizes = reps.select("id", "n_shingles")
    near = pairs.checkpoint()
    ids = near.select(F.col("a").alias("id")).union(near.select("b")).distinct().checkpoint()
    chosen = _texts_of(texts, ids).join(sizes, "id").checkpoint()
    if (chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= BROADCAST_BYTES:
        chosen = F.broadcast(chosen)
    left = chosen.select(F.col("id").alias("a"), F.col("text").alias("text_a"), F.col("n_shingles").alias("n_a"))
    right = chosen.select(F.col("id").alias("b"), F.col("text").alias("text_b"), F.col("n_shingles").alias("n_b"))
    both = near.join(right, "b").join(left, "a").withColumn("shared", shared_shingles("text_a", "text_b"))
    return both.where(100 * F.col("shared") >= MIN_PERCENT * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select(
        "a", "b")


def _components(links: DataFrame) -> DataFrame:
    members = links.select(F.col("b").alias("node"), F.col("a").alias("key")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("key")))
    return connected_components(members).select(F.col("node").alias("id"), "component")


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of `docs`; kept marks the smallest id of each group.

    Texts without words (empty, blank or NULL) are linked with nothing. Rows that repeat an id are one
    document. A row with a NULL id cannot be named as a partner: it is kept and has no component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    features = texts.select("id", set_features("text").alias("f")).select("id", "f.*").checkpoint()
    named = features.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = named.groupBy("set_a", "set_b").agg(F.min("id").alias("rep")).checkpoint()
    reps = named.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").select(
        "id", "n_shingles", "bands", "sketch")

    in_band = reps.select("id", F.posexplode("bands").alias("number", "band"))
    shared = in_band.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    in_band = in_band.join(shared.select("band", "a"), "band").checkpoint()
    sketches = reps.select("id", "sketch").join(in_band.select("id").distinct(), "id", "left_semi").checkpoint()

    def with_sketches(pairs: DataFrame) -> DataFrame:
        a = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"))
        b = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))
        return pairs.join(b, "b").join(a, "a").where(sketch_distance("sketch_a", "sketch_b") <= MAX_SKETCH_BITS).select(
            "a", "b")

    first = with_sketches(in_band.where("id > a").select("a", F.col("id").alias("b")).distinct())
    links = confirmed(first, reps, texts).checkpoint()
    groups = _components(links)

    # what the comparison with the smallest member left apart
    labelled = in_band.join(groups, "id", "left").select(
        "band", "number", "id", "a", F.coalesce("component", "id").alias("component"))
    split = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("band")
    apart = labelled.join(split, "band").checkpoint()
    ids = apart.select("id").distinct().checkpoint()
    sketches = _texts_of(texts, ids).select("id", large_sketch("text").alias("sketch")).join(
        reps.select("id", "bands"), "id").checkpoint()
    apart = apart.join(sketches, "id")
    x, y = apart.alias("x"), apart.alias("y")
    first_shared = F.array_position(F.zip_with("x.bands", "y.bands", lambda p, q: p == q), F.lit(True)) - 1
    second = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.id") < F.col("y.id"))
                    & (F.col("x.id") != F.col("x.a")) & (F.col("x.component") != F.col("y.component"))
                    & (sketch_distance("x.sketch", "y.sketch", LARGE_SAMPLES // 16) <= MAX_LARGE_BITS)
                    & (first_shared == F.col("x.number"))).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    links = links.union(confirmed(second, reps, texts)).checkpoint()
    groups = _components(links).withColumnRenamed("id", "rep")

    named_groups = classes.join(groups, "rep", "left").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("component_id"))
    joined = features.select("id", "n_shingles", "set_a", "set_b").join(named_groups, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNull(), None).otherwise(F.coalesce("component_id", "id"))
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The rows of `docs` without those that nearly repeat a document of smaller id."""
    limit_batches(spark)
    groups = group_near_duplicates(docs).checkpoint()
    gone = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
