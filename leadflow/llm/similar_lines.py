"""Lines that repeat an earlier line of the corpus, exactly or nearly.

A line is its set of words. A line goes if the corpus holds an earlier one
(smaller document id, or higher up in the same document) whose Jaccard
similarity is at least 75 %. This is an exact set-similarity join:

1.  Lines with equal sets collapse to their first occurrence.
2.  Words are ordered by rarity. Two sets that are similar enough must share
    one of their rarest words, so each line is listed only under the first
    |x| - ceil(0.75 |x|) + 1 of its words.
3.  Lines that meet under a word are compared if their lengths allow the
    similarity, if enough words follow the common one in both, and if their
    parity bitmaps differ in no more bits than their sets may differ in words.
    None of these filters can reject a similar pair.
4.  The Jaccard similarity of the rest is computed from the lines themselves.

`judge_lines` counts every link, but never makes a row for each. Lines are put
into groups of near copies first, by the earliest line that shares a MinHash
key. The join then only has to find groups that hold similar lines, and the
lines of such groups are compared in blocks, each of which gives one count per
line. How lines are grouped changes the time this takes, never a count.

Where only the repeated lines matter (`repeated_lines`), each line is first compared with the earliest line that
shares one of its MinHash samples. That settles nearly all members of a group
of near copies with one comparison each. The full join then looks for earlier
partners of the other lines only, among all lines, so the result is the same.

Rarity comes from the word counts of the whole corpus, in 65,536 hashed
counters, so the order fits every task. A shared counter only makes a word
look more frequent than it is, which costs time but never a match.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from leadflow.llm.text_blocks import (SpanHasher, blocks, order_within_rows, packed_rows, runs, scramble, with_text,
                                      words)
from leadflow.session import ensure_checkpoint_dir, limit_batches, stored
from leadflow.sources.tables import read_table

MIN_PERCENT = 75
COUNTER_BITS = 16
#: Lists of line numbers are broadcast to the scan that picks the lines up to this many numbers in all.
BROADCAST_NUMBERS = 4_000_000
#: Lines known to repeat an earlier one are broadcast up to this many (16 bytes each).
BROADCAST_LINES = 500_000
#: MinHash samples per line; two similar lines share none with a probability of at most 0.25 ** SAMPLES.
SAMPLES = 3
#: Keys that put near copies into one group, each made of two MinHash samples.
GROUP_KEYS = 3
#: Lines are compared in blocks of about this many bytes, LINE_BYTES added for each line: at most 2,048 lines.
COMPARED_BYTES = 1 << 20
LINE_BYTES = 512
#: Small blocks are compared together, up to this many lines.
PACKED_LINES = 64
#: Words that a block of lines is compared by at once.
COMPARED_WORDS = 4096

LISTED_LINE = StructType([StructField("line", IntegerType()), StructField("size", IntegerType()),
                          StructField("bits_0", LongType()), StructField("bits_1", LongType()),
                          StructField("keys", ArrayType(LongType()))])


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of the lines that hold a word: row, number in its text, first word (with an end mark); and all word hashes."""
    starts, ends, _ = words(data, offsets)
    hashes = SpanHasher(data)(starts, ends)
    line_start, line_end, _ = runs(data != 10, offsets)
    first, after = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    use = after > first
    line_start, first = line_start[use], first[use]
    row = np.searchsorted(offsets, line_start, side="right") - 1
    breaks = np.append(0, np.cumsum(data == 10))
    return row, breaks[line_start] - breaks[offsets[row]], np.append(first, len(starts)), hashes


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each line in ascending order, their line, and each line's bounds."""
    line = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = order_within_rows(hashes, line)
    hashes, line = hashes[order], line[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    hashes, line = hashes[new], line[new]
    return hashes, line, np.searchsorted(line, np.arange(len(first)))


def _bitmaps(hashes: np.ndarray, line: np.ndarray, n: int) -> np.ndarray:
    """128 bits for each of n lines: the parity of the number of its words that fall on each bit."""
    bit = (scramble(hashes) & np.uint64(127)).astype(np.int64)
    flips = np.bincount(line * 128 + bit, minlength=n * 128) & 1
    return np.packbits(flips.astype(np.uint8).reshape(-1, 128), axis=1).view(np.uint64)


def _group_fields(hashes: np.ndarray, line: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Size, parity bitmap and group keys of each line."""
    size = np.diff(bounds)
    bits = _bitmaps(hashes, line, len(size))
    # word hashes are spread evenly, so that an odd factor is enough to put them in another order
    factors = scramble(np.arange(1, 2 * GROUP_KEYS + 1, dtype=np.uint64)) | np.uint64(1)
    samples = [np.minimum.reduceat(hashes * factor, bounds[:-1]) for factor in factors]
    keys = np.stack([scramble(a + scramble(b)) for a, b in zip(samples[::2], samples[1::2])], axis=1)
    ends = pa.array(np.arange(len(size) + 1, dtype=np.int32) * GROUP_KEYS)
    return [pa.array(size.astype(np.int32)), _signed(bits[:, 0]), _signed(bits[:, 1]),
            pa.ListArray.from_arrays(ends, _signed(keys.ravel()))]


def _scan(batches: Iterator[pa.RecordBatch], grouped: bool) -> Iterator[pa.RecordBatch]:
    """Lines of (id, text) rows as (id, line, set_a, set_b); then, with a NULL id, (counter, words) of the whole task.

    `grouped` adds the columns of `_group_fields`.
    """
    names = ["id", "line", "set_a", "set_b"] + ["size", "bits_0", "bits_1", "keys"] * grouped
    total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        ids = batch.column(0)
        for at, data, offsets in blocks(batch.column(1)):
            row, number, first, hashes = _lines(data, offsets)
            if not len(row):
                continue
            total += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
            hashes, line, bounds = _distinct(hashes, first)
            a, b = (np.add.reduceat(scramble(hashes + np.uint64(i)), bounds[:-1]) for i in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row + at)), pa.array(number.astype(np.int32)), _signed(a), _signed(b)]
                + (_group_fields(hashes, line, bounds) if grouped else []), names=names)
    some = np.flatnonzero(total)
    rest = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())][:len(names) - 3]
    yield pa.RecordBatch.from_arrays([pa.nulls(len(some), pa.int64()), pa.array(some.astype(np.int32)),
                                      pa.array(total[some]), *(pa.nulls(len(some), kind) for kind in rest)],
                                     names=names)


def scan_lines(texts: DataFrame, grouped: bool = False) -> tuple[DataFrame, np.ndarray]:
    """Every line that holds a word with its set fingerprint, and the rank of each word counter, rarest first.

    `grouped` adds what `leading_lines` needs.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan(batches, grouped)

    schema = "id long, line int, set_a long, set_b long"
    if grouped:
        schema += ", size int, bits_0 long, bits_1 long, keys array<long>"
    scanned = texts.select("id", "text").mapInArrow(scan, schema).checkpoint()
    total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    counted = scanned.where("id IS NULL").groupBy("line").agg(F.sum("set_a"))
    for counter, n in counted.collect():  # at most 65,536 rows
        total[counter] = n
    rank = np.empty(len(total), dtype=np.uint64)
    rank[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.uint64)
    return scanned.where("id IS NOT NULL"), rank


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _list_lines(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray, rank: np.ndarray,
                samples: int) -> tuple[np.ndarray, list[pa.Array]]:
    """Row and LISTED_LINE fields of the wanted lines, given as row * 2^32 + line."""
    row, number, first, hashes = _lines(data, offsets)
    use = np.isin((row << 32) + number, wanted)
    hashes = hashes[np.repeat(use, np.diff(first))]
    first = np.append(0, np.cumsum(np.diff(first)[use]))
    row, number = row[use], number[use]
    if not len(row):
        return row, []
    # the counter is the top of the hash: put its rank there and words sort by rarity
    top = np.uint64(64 - COUNTER_BITS)
    ranked = (rank[hashes >> top] << top) | (hashes & np.uint64((1 << int(top)) - 1))
    ranked, line, bounds = _distinct(ranked, first)
    size = np.diff(bounds)
    bits = _bitmaps(ranked, line, len(size))
    if samples:
        length = np.full(len(size), samples)
        keys = np.stack([np.minimum.reduceat(scramble(ranked + np.uint64(i)), bounds[:-1])
                         for i in range(1, samples + 1)], axis=1).ravel()
    else:
        length = size - -(-MIN_PERCENT * size // 100) + 1
        keys = ranked[np.arange(len(ranked)) - bounds[:-1][line] < length[line]]
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), _signed(keys))
    return row, [pa.array(number.astype(np.int32)), pa.array(size.astype(np.int32)), _signed(bits[:, 0]),
                 _signed(bits[:, 1]), lists]


def listed_lines(text: Column, numbers: Column, rank: np.ndarray, samples: int) -> Column:
    """array<LISTED_LINE>: size, parity bitmap and keys of the numbered lines of each text.

    The keys are the rarest words, or that many MinHash samples if `samples` is not 0.
    """
    def find(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        rows, values = [np.zeros(0, np.int64)], []
        starts = numbers.offsets.to_numpy()
        flat = numbers.values.to_numpy(zero_copy_only=False).astype(np.int64)
        for at, data, offsets in blocks(texts):
            own = starts[at:at + len(offsets)]
            wanted = (np.repeat(np.arange(len(offsets) - 1), np.diff(own)) << 32) + flat[own[0]:own[-1]]
            row, fields = _list_lines(data, offsets, wanted, rank, samples)
            if len(row):
                rows.append(row + at)
                values.append(pa.StructArray.from_arrays(fields, names=LISTED_LINE.names))
        if not values:
            return pa.array([[]] * len(texts), pa.list_(pa.struct([
                ("line", pa.int32()), ("size", pa.int32()), ("bits_0", pa.int64()), ("bits_1", pa.int64()),
                ("keys", pa.list_(pa.int64()))])))
        ends = np.searchsorted(np.concatenate(rows), np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays(values))

    return F.arrow_udf(find, ArrayType(LISTED_LINE))(text, numbers)


def _by_document(places: DataFrame) -> DataFrame:
    """(id, numbers) from structs `at` (id, line), broadcast if they are few; a list is bounded by its document."""
    lists = stored(places.groupBy(F.col("at.id").alias("id")).agg(F.collect_list("at.line").alias("numbers")))
    size = lists.agg(F.sum(F.size("numbers") + 2)).first()[0] or 0
    return F.broadcast(lists) if size <= BROADCAST_NUMBERS else lists


def list_lines(texts: DataFrame, numbers: DataFrame, rank: np.ndarray, samples: int = 0) -> DataFrame:
    """(id, LISTED_LINE fields) of the numbered lines."""
    return texts.join(numbers, "id").select(
        "id", F.explode(listed_lines(F.col("text"), F.col("numbers"), rank, samples)).alias("l")).select("id", "l.*")


def _bitmaps_allow(x: str, y: str, both: Column) -> Column:
    """Whether two parity bitmaps differ in no more bits than similar sets of `both` words in all may."""
    distance = sum((F.bit_count(F.col(f"{x}.bits_{i}").bitwiseXOR(F.col(f"{y}.bits_{i}"))) for i in (0, 1)), F.lit(0))
    share = 100 + MIN_PERCENT  # similar sets have at least MIN_PERCENT * both / share words in common
    return share * distance <= (share - 2 * MIN_PERCENT) * both


def _may_be_similar(x: str, y: str) -> Column:
    """Whether the sizes and parity bitmaps of two lines allow the similarity."""
    sizes = F.col(f"{x}.size"), F.col(f"{y}.size")
    return (100 * F.least(*sizes) >= MIN_PERCENT * F.greatest(*sizes)) & _bitmaps_allow(x, y, sizes[0] + sizes[1])


def leading_lines(every: DataFrame, firsts: DataFrame) -> DataFrame:
    """(at, lead): the earliest line that shares a group key with `at`, the first line of a set, and may be similar."""
    under = every.select(F.explode("keys").alias("key"), F.struct("id", "line", "size", "bits_0", "bits_1").alias("y"))
    heads = under.withColumn("x", F.first("y").over(Window.partitionBy("key").orderBy("y.id", "y.line")))
    return heads.where(((F.col("x.id") != F.col("y.id")) | (F.col("x.line") != F.col("y.line")))
                       & _may_be_similar("x", "y")).groupBy(F.struct("y.id", "y.line").alias("at")).agg(
        F.min(F.struct("x.id", "x.line")).alias("lead")).join(firsts.select("at"), "at", "left_semi")


def first_partners(sampled: DataFrame) -> DataFrame:
    """Pairs (a, b): a line b with the earliest line a under each of its samples, where the filters allow it."""
    under = sampled.select(F.explode("keys").alias("key"),
                           F.struct("id", "line", "size", "bits_0", "bits_1").alias("y"))
    heads = under.groupBy("key").agg(F.min("y").alias("x"), F.count("*").alias("n")).where("n > 1")
    return under.join(heads, "key").where(
        ((F.col("x.id") != F.col("y.id")) | (F.col("x.line") != F.col("y.line"))) & _may_be_similar("x", "y")
    ).select(F.struct("x.id", "x.line").alias("a"), F.struct("y.id", "y.line").alias("b")).distinct()


def in_groups(listed: DataFrame, leads: DataFrame) -> DataFrame:
    """The listed lines under the place of their lead: `candidates` then gives pairs of different groups."""
    leads = leads.select("at.id", "at.line", "lead")
    leads = F.broadcast(leads) if leads.count() <= BROADCAST_LINES else leads
    return listed.join(leads, ["id", "line"], "left").select(
        F.coalesce("lead.id", "id").alias("id"), F.coalesce("lead.line", "line").alias("line"),
        "size", "bits_0", "bits_1", "keys")


def candidates(listed: DataFrame, settled: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b) of listed lines, a the earlier, that pass every filter; all are structs (id, line).

    Lines of `settled` (id, line) still serve as a, but no partner is sought for them.
    """
    sought = F.lit(1)
    if settled is not None:
        known = settled.withColumn("known", F.lit(True))
        known = F.broadcast(known) if settled.count() <= BROADCAST_LINES else known
        listed = listed.join(known, ["id", "line"], "left")
        sought = F.when(F.col("known"), 0).otherwise(1)
    # size, place and whether a partner is sought share a column: the rows of this join are most of what is moved
    under = listed.select("id", "line", "size", "bits_0", "bits_1", sought.alias("sought"),
                          F.posexplode("keys").alias("place", "word")).select(
        "word", "id", "line",
        (F.shiftleft(F.col("size").cast("long"), 32) + 2 * F.col("place").cast("long") + F.col("sought")).alias("shape"),
        "bits_0", "bits_1")
    x, y = under.alias("x"), under.alias("y")
    x_size, y_size = F.shiftright("x.shape", 32), F.shiftright("y.shape", 32)
    x_rest, y_rest = (size - F.shiftright(F.col(f"{side}.shape").bitwiseAND(F.lit(0xFFFFFFFF)), 1)
                      for side, size in (("x", x_size), ("y", y_size)))
    both = x_size + y_size
    earlier = (F.col("x.id") < F.col("y.id")) | ((F.col("x.id") == F.col("y.id")) & (F.col("x.line") < F.col("y.line")))
    # both sides of the join stay the same rows, so that Spark moves them once: a filter on y alone would split them
    wanted = both * F.col("y.shape").bitwiseAND(F.lit(1)) > 0
    return x.join(y, (F.col("x.word") == F.col("y.word")) & earlier & wanted & _bitmaps_allow("x", "y", both)
                  & (100 * F.least(x_size, y_size) >= MIN_PERCENT * F.greatest(x_size, y_size))
                  & ((100 + MIN_PERCENT) * F.least(x_rest, y_rest) >= MIN_PERCENT * both)).select(
        F.struct("x.id", "x.line").alias("a"), F.struct("y.id", "y.line").alias("b")).distinct()


@F.arrow_udf(ArrayType(BinaryType()))
def pick_lines(text: pa.Array, numbers: pa.Array) -> pa.Array:
    """The numbered lines of each text."""
    out = []
    for value, wanted in zip(text.cast(pa.binary()).to_pylist(), numbers.to_pylist(), strict=True):
        split = value.split(b"\n")
        out.append([split[i] for i in wanted])
    return pa.array(out, pa.list_(pa.binary()))


@F.arrow_udf(BooleanType())
def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the word sets of two lines reach the similarity."""
    found = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        x, y = set(a.split()), set(b.split())
        common = len(x & y)
        found.append(100 * common >= MIN_PERCENT * (len(x) + len(y) - common))
    return pa.array(found, pa.bool_())


def _chosen_lines(texts: DataFrame, places: DataFrame) -> DataFrame:
    """(at, words) of the lines at `places`."""
    return texts.join(_by_document(places), "id").select("id", F.explode(F.arrays_zip(
        "numbers", pick_lines("text", "numbers").alias("words"))).alias("l")).select(
        F.struct("id", F.col("l.numbers").alias("line")).alias("at"), F.col("l.words").alias("words"))


def links(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of lines whose word sets are similar."""
    pairs = stored(pairs)
    chosen = _chosen_lines(texts, pairs.select(F.explode(F.array("a", "b")).alias("at")).distinct())
    left = chosen.select(F.col("at").alias("a"), F.col("words").alias("left"))
    right = chosen.select(F.col("at").alias("b"), F.col("words").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b")


class _Block:
    """Places and word sets of some lines."""

    def __init__(self, ids: np.ndarray, lines: np.ndarray, sizes: np.ndarray, hashes: np.ndarray):
        self.ids, self.lines, self.sizes, self.hashes = ids, lines, sizes, hashes

    def __add__(self, other: _Block) -> _Block:
        return _Block(*(np.concatenate(both) for both in zip(vars(self).values(), vars(other).values())))


def _similar_lines(x: _Block, y: _Block) -> np.ndarray:
    """Matrix of which lines of x are similar to which of y; rows of the same place do not count."""
    same = x is y
    both = x if same else x + y
    _, word, uses = np.unique(both.hashes, return_inverse=True, return_counts=True)
    shared = uses > 1  # other words are in one line only
    line = np.repeat(np.arange(len(both.sizes)), both.sizes)[shared[word]]
    word = (np.cumsum(shared) - 1)[word[shared[word]]]
    common = np.zeros((len(x.sizes), len(y.sizes)), dtype=np.float32)
    n = int(shared.sum())
    for start in range(0, n, COMPARED_WORDS):
        use = (word >= start) & (word < start + COMPARED_WORDS)
        holds = np.zeros((len(both.sizes), min(COMPARED_WORDS, n - start)), dtype=np.float32)
        holds[line[use], word[use] - start] = 1
        common += holds[:len(x.sizes)] @ holds[-len(y.sizes):].T
    needed = -(-MIN_PERCENT * (x.sizes[:, None] + y.sizes) // (100 + MIN_PERCENT))
    found = common >= needed
    if same:
        found &= (x.ids[:, None] != x.ids) | (x.lines[:, None] != x.lines)
    return found


def _tally(x: _Block, y: _Block, found: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of the lines of x that are similar to any of y: id, line, number of those, and the earliest one's id and line."""
    n = found.sum(axis=1)
    some = np.flatnonzero(n)
    order = np.lexsort((y.lines, y.ids))
    first = order[found[some][:, order].argmax(axis=1)] if len(some) else some
    return x.ids[some], x.lines[some], n[some], y.ids[first], y.lines[first]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each block's own lines with each other and with its guests, which follow them."""
    key, own, compared = None, None, False
    tallies: list[tuple[np.ndarray, ...]] = []

    def compare_own() -> None:
        nonlocal compared
        if own is not None and not compared and len(own.ids) > 1:
            tallies.append(_tally(own, own, _similar_lines(own, own)))
        compared = True

    def counted() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*tallies)] if tallies else [np.zeros(0, np.int64)] * 5
        tallies.clear()
        return pa.RecordBatch.from_arrays([pa.array(c.astype(kind)) for c, kind in zip(
            columns, (np.int64, np.int32, np.int64, np.int64, np.int32))], names=["id", "line", "n", "a_id", "a_line"])

    for batch in batches:
        sizes, hashes = [], []
        for _, data, offsets in blocks(batch.column("words")):
            _, _, first, found = _lines(data, offsets)
            found, _, bounds = _distinct(found, first)
            sizes.append(np.diff(bounds).astype(np.int32))
            hashes.append(found)
        if not sizes:
            continue
        sizes, hashes = np.concatenate(sizes), np.concatenate(hashes)
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
        ids, lines = batch.column("id").to_numpy(), batch.column("line").to_numpy()
        guest = batch.column("guest").to_numpy(zero_copy_only=False)
        block = np.stack([batch.column(c).to_numpy().astype(np.int64)
                          for c in ("host_id", "host_line", "part")], axis=1)
        # words of different blocks never match, so that small blocks can be compared together
        salt = scramble(scramble(scramble(block[:, 0].view(np.uint64)) + block[:, 1].view(np.uint64))
                        + block[:, 2].view(np.uint64))
        hashes ^= np.repeat(salt, sizes)

        def rows(start: int, end: int) -> _Block:
            return _Block(ids[start:end], lines[start:end], sizes[start:end], hashes[ends[start]:ends[end]])

        cuts = [0, *(np.flatnonzero((block[1:] != block[:-1]).any(axis=1)) + 1).tolist(), len(block)]
        at = 0
        while at < len(cuts) - 1:
            start, end = cuts[at], cuts[at + 1]
            # the first and the last block of a batch may go on in another one
            last = max(at, min(bisect_right(cuts, start + PACKED_LINES) - 1, len(cuts) - 2)) if at else at
            if last > at:
                some, visits = rows(start, cuts[last]), guest[start:cuts[last]]
                tallies.append(_tally(some, some, _similar_lines(some, some) & ~(visits[:, None] & visits)))
                at = last
                continue
            at += 1
            if block[start].tolist() != key:
                compare_own()
                key, own, compared = block[start].tolist(), None, False
            first_guest = start + int(np.searchsorted(guest[start:end], True))
            if first_guest > start:
                own = rows(start, first_guest) if own is None else own + rows(start, first_guest)
            if own is not None and first_guest < end:
                compare_own()
                for low in range(first_guest, end, COMPARED_BYTES // LINE_BYTES):
                    some = rows(low, min(low + COMPARED_BYTES // LINE_BYTES, end))
                    found = _similar_lines(own, some)
                    tallies += [_tally(own, some, found), _tally(some, own, found.T)]
        yield counted()
    compare_own()
    yield counted()


def count_links(texts: DataFrame, leads: DataFrame, pairs: DataFrame) -> DataFrame:
    """(at, n_links, partner) of each line that is similar to another one; `partner` is the earliest of those.

    `leads` (at, lead) puts lines into groups; a line without a lead is in its own. `pairs` (a, b) names the different
    groups that may hold lines similar to each other. A group is cut into blocks. Each block meets its own lines, those
    of the blocks after it, and those of the smaller groups it is paired with.
    """
    groups = leads.select("lead").union(pairs.select(F.explode(F.array("a", "b")))).distinct()
    alone = groups.select(F.col("lead").alias("at"), "lead").join(leads.select("at"), "at", "left_anti")
    members = stored(leads.select("at", "lead").union(alone))
    lines = stored(members.join(_chosen_lines(texts, members.select("at")), "at"))
    weights = stored(lines.groupBy("lead").agg(F.sum(F.octet_length("words") + LINE_BYTES).alias("weight")).withColumn(
        "blocks", F.ceil(F.col("weight") / COMPARED_BYTES).cast("int")))
    part = F.pmod(F.xxhash64("at.id", "at.line"), F.col("blocks")).cast("int")
    own = lines.join(weights, "lead").select(
        F.col("lead").alias("host"), "at", "words", part.alias("own"),
        F.explode(F.sequence(F.lit(0), part)).alias("part")).select(
        "host", "part", (F.col("part") < F.col("own")).alias("guest"), "at", "words")
    a, b = (weights.select(F.col("lead").alias(side), F.struct("weight", "blocks", "lead").alias(f"{side}_group"))
            for side in "ab")
    sides = F.col("a_group"), F.col("b_group")
    visits = pairs.join(a, "a").join(b, "b").select(
        F.greatest(*sides).alias("host"), F.least(*sides)["lead"].alias("lead"))
    guests = lines.join(visits, "lead").select(
        F.col("host.lead").alias("host"), F.explode(F.sequence(F.lit(0), F.col("host.blocks") - 1)).alias("part"),
        F.lit(True).alias("guest"), "at", "words")
    met = own.union(guests).select(F.col("host.id").alias("host_id"), F.col("host.line").alias("host_line"), "part",
                                   "guest", "at.*", "words")
    block = ["host_id", "host_line", "part"]
    return met.repartition(*block).sortWithinPartitions(*block, "guest").mapInArrow(
        _compare, "id long, line int, n long, a_id long, a_line int").groupBy(F.struct("id", "line").alias("at")).agg(
        F.sum("n").alias("n_links"),
        F.min(F.struct(F.col("a_id").alias("id"), F.col("a_line").alias("line"))).alias("partner"))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id IS NOT NULL AND text IS NOT NULL")


def _first_lines(every: DataFrame) -> DataFrame:
    """First occurrence `at` (id, line) of each word set."""
    return every.groupBy("set_a", "set_b").agg(F.min(F.struct("id", "line")).alias("at"))


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_lines, n_removed, removed, n_links, class_id) per document that has a line with a word.

    `removed` lists the numbers, from 0, of lines that repeat an earlier one. `n_links` counts, over the
    document's lines, the different word sets each is similar to. `class_id` is the smallest document id that
    holds the first occurrence of one of its lines or of a line similar to that. Lines without words never
    match. Rows that share an id are read as one document. Rows with a NULL id take no part.
    """
    texts = _texts(docs, id_col, text_col)
    every, rank = scan_lines(texts, grouped=True)
    firsts = stored(_first_lines(every))
    leads = stored(leading_lines(every, firsts))
    pairs = stored(candidates(in_groups(list_lines(texts, _by_document(firsts), rank), leads)))
    sets = firsts.join(stored(count_links(texts, leads, pairs)), "at", "left")
    judged = every.join(sets, ["set_a", "set_b"]).select(
        "id", "line", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.least("at.id", "partner.id").alias("class_id"),
        ((F.struct("id", "line") != F.col("at")) | F.coalesce(F.col("partner") < F.col("at"), F.lit(False))
         ).alias("gone"))
    return judged.groupBy("id").agg(
        F.count("*").alias("n_lines"), F.count_if("gone").alias("n_removed"),
        F.collect_list(F.when(F.col("gone"), F.col("line"))).alias("removed"), F.sum("n_links").alias("n_links"),
        F.min("class_id").alias("class_id")).withColumnRenamed("id", id_col)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   samples: int = SAMPLES) -> DataFrame:
    """(id, n_lines, removed) per document that has a line with a word, as `judge_lines` gives them, without links.

    More `samples` settle more lines before the full join. They do not change the result.
    """
    texts = _texts(docs, id_col, text_col)
    every, rank = scan_lines(texts)
    firsts = _first_lines(every)
    numbers = _by_document(firsts)
    settled = stored(links(texts, first_partners(list_lines(texts, numbers, rank, samples))).select("b.*").distinct())
    others = links(texts, candidates(list_lines(texts, numbers, rank), settled)).select("b.*").distinct()
    later = settled.union(others).select(F.struct("id", "line").alias("at"), F.lit(True).alias("later"))
    judged = every.join(firsts.join(later, "at", "left"), ["set_a", "set_b"]).select(
        "id", "line", ((F.struct("id", "line") != F.col("at")) | F.coalesce("later", F.lit(False))).alias("gone"))
    return judged.groupBy(F.col("id").alias(id_col)).agg(
        F.count("*").alias("n_lines"), F.collect_list(F.when(F.col("gone"), F.col("line"))).alias("removed"))


@F.arrow_udf(StringType())
def without_lines(text: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the numbered lines; unchanged where there are none."""
    out = []
    for value, numbers in zip(text.to_pylist(), removed.to_pylist(), strict=True):
        if value is not None and numbers:
            gone = set(numbers)
            value = "\n".join(x for i, x in enumerate(value.split("\n")) if i not in gone)
        out.append(value)
    return pa.array(out, pa.string())


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated lines of every document: how many there are, how many go, and what they are similar to."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    judged = judge_lines(docs)
    none = F.lit(0).cast("long")
    return docs.select("doc_id").join(judged.drop("removed"), "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", none).alias("n_links"),
        F.coalesce("n_lines", none).alias("n_lines"), F.coalesce("n_removed", none).alias("n_removed"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """`docs` without lines that repeat an earlier one; documents that lose every line with a word go too."""
    limit_batches(spark)
    judged = stored(repeated_lines(docs).where(F.size("removed") > 0).select(
        F.col("doc_id").alias("_id"), F.col("removed").alias("_removed"),
        (F.size("removed") == F.col("n_lines")).alias("_empty")))
    if (judged.agg(F.sum(F.size("_removed") + 2)).first()[0] or 0) <= BROADCAST_NUMBERS:
        judged = F.broadcast(judged)
    cut = packed_rows(docs, "doc_id", "text").join(judged, F.col("doc_id") == F.col("_id"), "left").where(
        ~F.coalesce("_empty", F.lit(False)))
    # a condition around the function does not keep texts from it: only NULL in their place spares them the way
    changed = F.when(F.col("_id").isNotNull(), F.col("text"))
    text = F.when(F.col("_id").isNull(), F.col("text")).otherwise(without_lines(changed, "_removed"))
    return cut.select(with_text(text, docs).alias("_row")).select("_row.*")
