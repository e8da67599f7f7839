"""Token ids of a corpus as compact files: canonical Huffman codes of limited length.

A folder written by `write_token_files` holds two Parquet datasets:

* `codes` (id, bits): the code length of every id that occurs. Codes are
  canonical: numbered upwards by length, then by id, so the lengths say it all.
* `blocks`: whole documents in ascending order of their id, about BLOCK_IDS
  token ids in each row. `payload` is a stream of 32-bit little-endian words
  whose bits are read from the highest down. `lanes` holds, for every LANE ids,
  the number of bits they take (16-bit), so reading can begin at each of these
  checkpoints. Lanes run on within a part of PART_IDS ids; the next part begins
  at a new word. `doc_ids`, `lengths` and `start` tell whose ids they are.

A block is decoded by itself: all of its lanes advance together, one table look-up
an id.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.text_blocks import IS_SPACE, fold_ascii_case, release_memory, words
from leadflow.session import work_dir
from leadflow.sources.tables import read_table

END_ID = 2
MAX_BITS = 18
LANE = 256
PART_IDS = BLOCK_IDS = 1 << 18
#: Distinct strings that the memory of a task keeps before it drops those seen once.
REMEMBERED = 200_000
#: Stands for the end of a document among its words and pieces.
END = b"\n"
BLOCK_BYTES = 2 << 20

# Words of these characters are lower-cased and cut into pieces the same way here, as long as the vocabulary asks for
# just these steps: ASCII without the apostrophe, and the letters from À to ÿ, whose first byte is _LATIN.
_PLAIN_PIECE = "^[!-&(-~ß-öø-ÿ]*$"
_LATIN = 0xC3
_SPACE, _LETTER, _DIGIT, _MARK, _ODD = range(5)
_KINDS = np.full(256, _ODD, np.uint8)
_KINDS[0x21:0x7F] = _MARK
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), _LATIN]] = _LETTER
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[0x27] = _ODD
_KINDS[IS_SPACE] = _SPACE
_PLAIN_STEPS = ("NFC", r"\s+", "Lowercase", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+", "ByteLevel")


def _steps(spec: dict) -> tuple[str, ...]:
    """Names and patterns of a vocabulary's normalising and splitting steps."""
    parts = [*(spec["normalizer"] or {}).get("normalizers", []), *(spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
    return tuple(p["pattern"]["Regex"] if "pattern" in p else p["type"] for p in parts)


class _Runs:
    """Numbered runs of ids in one flat array."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = ids, lengths

    def take(self, which: np.ndarray) -> _Runs:
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        starts = np.cumsum(self.lengths) - self.lengths
        where = np.repeat(starts[which] - (ends - lengths), lengths) + np.arange(lengths.sum())
        return _Runs(self.ids[where], lengths)

    def merged(self, ends: np.ndarray) -> _Runs:
        """Neighbours joined: the new runs end before the old runs `ends`."""
        return _Runs(self.ids, np.diff(np.append(0, np.cumsum(self.lengths))[ends], prepend=0))

    def followed_by(self, other: _Runs) -> _Runs:
        return _Runs(np.append(self.ids, other.ids), np.append(self.lengths, other.lengths))


class _Memory:
    """Ids of strings that were encoded before; all others are encoded once, with `encode`.

    A full memory keeps only strings that came up again since they were learned.
    """

    def __init__(self, encode: Callable[[list], _Runs]):
        self._encode = encode
        self._number: dict = {}
        self._runs = _Runs(np.zeros(0, np.int32), np.zeros(0, np.int64))
        self._used = np.zeros(0, np.int64)

    def _forget(self) -> None:
        keep = np.flatnonzero(self._used > 1)
        keep = keep if len(keep) < REMEMBERED // 2 else keep[:0]
        texts = list(self._number)
        self._number = {texts[old]: new for new, old in enumerate(keep.tolist())}
        self._runs, self._used = self._runs.take(keep), self._used[keep] // 2

    def take(self, texts: list, index: np.ndarray) -> _Runs:
        """Ids of texts[i] for every i of `index`; no string stands in `texts` twice."""
        if len(self._number) > REMEMBERED:
            self._forget()
        new = [text for text in texts if text not in self._number]
        if new:
            runs = self._encode(new)
            self._number.update(zip(new, range(len(self._number), len(self._number) + len(new)), strict=True))
            self._runs = self._runs.followed_by(runs)
            self._used = np.append(self._used, np.zeros(len(new), np.int64))
        number = np.fromiter(map(self._number.__getitem__, texts), np.int64, len(texts))
        self._used[number] += np.bincount(index, minlength=len(texts))
        return self._runs.take(number[index])


class WordEncoder:
    """Token ids of texts, for a vocabulary that drops white space and encodes every word by itself.

    Plain words are cut into pieces by the vocabulary's own rules, for a whole block of texts at once, and the pieces
    go straight to the library's model. Other words go through the library's whole chain of steps as they are.
    Both are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        self._special = [t["content"].encode() for t in spec["added_tokens"]]
        # a special string of one kind of characters could not be told from a piece
        self._has_plain_steps = _steps(spec) == _PLAIN_STEPS and all(
            len(set(_KINDS[list(special)])) > 1 for special in self._special)
        # the model reads each byte as a character of its own
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._characters = {byte: character for c in (*range(0x21, 0x7F), *range(0xC0, 0x100)) for byte, character in zip(
            chr(c).encode(), byte_level.pre_tokenize_str(chr(c))[0][0], strict=True)}
        self._memory = _Memory(self._encode_new)

    def _encode_new(self, strings: list[bytes]) -> _Runs:
        texts = pa.array(strings, pa.binary()).cast(pa.string())
        plain = pc.match_substring_regex(texts, _PLAIN_PIECE) if self._has_plain_steps else pa.array([False] * len(texts))
        for special in self._special:
            plain = pc.and_not(plain, pc.match_substring(texts, special.decode()))
        odd = texts.filter(pc.invert(plain)).to_pylist()
        chained = iter(self._library.encode_batch_fast(odd, add_special_tokens=False))
        tokenize, characters = self._model.tokenize, self._characters
        found = []
        for string, is_plain in zip(strings, plain.to_numpy(zero_copy_only=False).tolist(), strict=True):
            if is_plain:
                piece = string.decode("latin-1")
                found.append([t.id for t in tokenize(piece if string.isascii() else piece.translate(characters))])
            else:
                ids = next(chained).ids
                found.append([END_ID] if string == END else ids)
        return _Runs(np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)))

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes with plain words in lower case; where pieces and odd words start, and where they end."""
        starts, ends, _ = words(data, offsets)
        if not len(starts) or not self._has_plain_steps:
            return data, starts, ends
        kinds = _KINDS[data]
        second = np.flatnonzero(data[:-1] == _LATIN) + 1
        kinds[second] = np.where((data[second] == 0x97) | (data[second] == 0xB7), _ODD, _LETTER)  # × and ÷
        odd = kinds == _ODD
        whole = data.tobytes()
        for special in self._special:
            at = whole.find(special)
            while at >= 0:
                odd[at] = True
                at = whole.find(special, at + 1)
        odd_words = np.unique(np.searchsorted(starts, np.flatnonzero(odd), side="right") - 1)
        lower = fold_ascii_case(data)
        lower[second] += ((data[second] < 0x9F) * 0x20).astype(np.uint8)
        # a piece starts with a word, with another kind of character, and with every digit
        cut = np.append(True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)) & (kinds != _SPACE)
        cut[starts] = True
        sizes = (ends - starts)[odd_words]
        inside = np.repeat(starts[odd_words] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        lower[inside], cut[inside] = data[inside], False
        cut[starts[odd_words]] = True
        pieces = np.flatnonzero(cut)
        # it ends where the next one starts, or with its word
        word_end = ends[np.searchsorted(starts, pieces, side="right") - 1]
        return lower, pieces, np.minimum(np.append(pieces[1:], len(data)), word_end)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by END_ID, and their number for each text."""
        texts = texts.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.append(0, np.cumsum([len(text) for text in texts]))
        data, starts, ends = self._cut(data, offsets)
        bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        strings = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(bounds), pa.py_buffer(data[~IS_SPACE[data]])]).dictionary_encode()
        different = strings.dictionary.to_numpy(zero_copy_only=False).tolist()
        # every text is followed by END
        after = np.searchsorted(starts, offsets[1:])
        index = np.insert(strings.indices.to_numpy(), after, len(different))
        found = self._memory.take([*different, END], index).merged(after + np.arange(1, len(offsets)))
        return found.ids, found.lengths


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol in a Huffman code of least total length whose codes take at most `max_bits` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    single = np.asarray(counts, dtype=np.int64)[order]
    packages, levels = np.zeros(0, np.int64), []
    for _ in range(max_bits):
        both = np.concatenate([single, packages])
        by_weight = np.argsort(both, kind="stable")
        levels.append(by_weight < n)
        both = both[by_weight]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    bits, take = np.zeros(n, np.int64), 2 * n - 2
    for alone in reversed(levels):
        symbols = int(alone[:take].sum())
        bits[:symbols] += 1
        take = 2 * (take - symbols)
    result = np.zeros(n, np.int64)
    result[order] = bits
    return result


class Code:
    """The canonical code of a set of ids with given code lengths."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        ids, bits = np.asarray(ids, np.int64)[order], np.asarray(bits, np.int64)[order]
        self.width = int(bits.max(initial=1))
        span = np.int64(1) << (self.width - bits)  # entries of the look-up table that begin with a code
        first = np.cumsum(span) - span
        self.code, self.bits = np.zeros((2, int(ids.max(initial=0)) + 1), np.int64)
        self.code[ids], self.bits[ids] = first >> (self.width - bits), bits
        self.table_id = np.zeros(1 << self.width, np.uint32)
        self.table_bits = np.zeros(1 << self.width, np.uint8)
        used = int(span.sum())
        self.table_id[:used], self.table_bits[:used] = np.repeat(ids, span), np.repeat(bits, span)

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """(payload, lanes) of a row of ids."""
        payload, lanes = [], []
        for at in range(0, len(ids), PART_IDS):
            part = ids[at:at + PART_IDS]
            bits = self.bits[part]
            ends = np.cumsum(bits)
            begins = ends - bits
            word = begins >> 5
            shifted = self.code[part].astype(np.uint64) << (64 - bits - (begins & 31)).astype(np.uint64)
            n = int(word[-1]) + 2
            # codes never overlap, so sums stay below 2^32 and are exact
            stream = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), n)
            stream += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
            payload.append(stream[:-(-int(ends[-1]) // 32)].astype("<u4").tobytes())
            lanes.append(np.add.reduceat(bits, np.arange(0, len(part), LANE)).astype("<u2").tobytes())
        return b"".join(payload), b"".join(lanes)

    def unpack(self, payload: bytes, lanes: bytes, n: int) -> np.ndarray:
        """The n ids behind pack()."""
        stream, lane_bits = np.frombuffer(payload, "<u4"), np.frombuffer(lanes, "<u2").astype(np.int64)
        ids, word, peek = np.zeros(n, np.uint32), 0, np.uint64(64 - self.width)
        for at in range(0, n, PART_IDS):
            count = min(PART_IDS, n - at)
            bits = lane_bits[at // LANE:-(-(at + count) // LANE)]
            words = -(-int(bits.sum()) // 32)
            part = np.append(stream[word:word + words], [0, 0]).astype(np.uint64)
            pairs = (part[:-1] << np.uint64(32)) | part[1:]
            word += words
            position = np.cumsum(bits) - bits
            out = np.zeros((LANE, len(bits)), np.uint32)
            for step in range(LANE):
                seen = (pairs[np.minimum(position >> 5, words)] << (position & 31).astype(np.uint64)) >> peek
                seen = seen.astype(np.int64)
                out[step] = self.table_id[seen]
                position += self.table_bits[seen]
            ids[at:at + count] = out.T.ravel()[:count]  # a last lane that is not full runs on into nothing
        return ids


def _slices(names: pa.Array, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Consecutive rows with about BLOCK_BYTES of text; a longer text comes alone."""
    texts = texts.fill_null("")
    share = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // BLOCK_BYTES
    edges = np.flatnonzero(np.diff(share, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield names.slice(a, b - a), texts.slice(a, b - a)


def _encode_blocks(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Rows of whole documents with their plain ids, in the order of the input."""
    encoder, part, before = load_encoder(path), TaskContext.get().partitionId(), 0
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def block() -> pa.RecordBatch:
        nonlocal before
        doc_ids = pa.concat_arrays([h[0] for h in held])
        ids, lengths = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
        held.clear()
        row = pa.record_batch([
            pa.array([part]), pa.array([before]), pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
            pa.array([lengths], pa.list_(pa.int64())), pa.array([ids.astype("<u4").tobytes()])],
            names=["part", "before", "doc_ids", "lengths", "ids"])
        before += len(ids)
        return row

    for batch in batches:
        for names, texts in _slices(*batch.columns):
            held.append((names, *encoder.encode(texts)))
            if sum(len(h[1]) for h in held) >= BLOCK_IDS:
                yield block()
        release_memory()  # what the last batch took
    if held:
        yield block()


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
            counts = np.pad(counts, (0, max(0, len(found) - len(counts))))
            counts[:len(found)] += found
    seen = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the token ids of every text, each followed by END_ID, in ascending order of `id_col`.

    A NULL or empty text is a document of END_ID alone. Documents with a NULL id come first; rows that share
    an id follow one another, ordered by a hash of their text. Other columns of `docs` play no part.
    The folder must not exist yet.
    """
    spark = docs.sparkSession
    plain = work_dir(spark, "token-ids")
    id_type = docs.schema[id_col].dataType.simpleString()
    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first(), "tie")
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "tie").select("doc_id", "text"))
    ordered.mapInArrow(
        lambda batches: _encode_blocks(batches, vocabulary_path),
        f"part long, before long, doc_ids array<{id_type}>, lengths array<long>, ids binary").write.parquet(plain)
    plain = spark.read.parquet(plain)

    counts = plain.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counts.orderBy("id").toPandas()  # at most one row for each entry of the vocabulary
    ids, bits = counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy())
    spark.createDataFrame(list(zip(ids.tolist(), bits.tolist(), strict=True)), "id long, bits int").coalesce(
        1).write.parquet(f"{folder}/codes")

    # one row for each partition of the sort
    parts = plain.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("n"))
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("part_start"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, bits)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                payload, lanes = code.pack(np.frombuffer(row["ids"][0].as_buffer(), "<u4"))
                yield pa.record_batch([row["start"], row["doc_ids"], row["lengths"], pa.array([lanes]), pa.array([payload])],
                                      names=["start", "doc_ids", "lengths", "lanes", "payload"])

    (plain.join(F.broadcast(parts), "part")
     .select((F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "lengths", "ids")
     .mapInArrow(coded, f"start long, doc_ids array<{id_type}>, lengths array<long>, lanes binary, payload binary")
     .write.parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document: `start` counts the ids of all documents before it, and
    `ids` holds its own as little-endian unsigned 32-bit integers."""
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    ids, bits = codes["id"].to_numpy(), codes["bits"].to_numpy()
    blocks = spark.read.parquet(f"{folder}/blocks")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, bits)
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, lengths, lanes, payload = (column[i] for column in batch.columns)
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                found = code.unpack(payload.as_buffer(), lanes.as_buffer(), int(ends[-1])).astype("<u4")
                own = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [
                    None, pa.py_buffer(np.append(0, ends * 4).astype(np.int64)), pa.py_buffer(found)])
                yield pa.record_batch([doc_ids.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths),
                                       own.cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(plain, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the files written for them.

    The vocabulary defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
