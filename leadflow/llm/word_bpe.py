"""Byte-pair encoding and decoding of whole columns with batched merge rounds.

The vocabulary is one whose words are independent of each other: white space
separates words and is dropped, and the last symbol of a word carries an end
mark. So every distinct word is encoded once per task and reused.

The symbols of many words lie in one flat array. In each round every word
merges its lowest-ranked pair of neighbours, wherever the pair occurs in it,
until no word has a known pair left. The rank of a pair comes from a binary
search over the sorted keys of all known pairs.

Normalising a word and splitting it into pieces is left to the vocabulary's
own components in the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from leadflow.llm.text_blocks import blocks, release_memory
from leadflow.sources.tables import read_table

#: Distinct words remembered by a task before it starts a new memory.
REMEMBERED_WORDS = 100_000
NO_RANK = np.iinfo(np.int32).max
#: Texts are cut into words at ASCII white space, so a word may still hold other kinds, such as a no-break space.
WHITE_SPACE = re.compile(r"\s")


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The chosen stretches of `values`, one after the other."""
    chosen = lengths[which]
    ends = np.cumsum(chosen)
    return values[np.repeat(starts[which] - (ends - chosen), chosen) + np.arange(int(chosen.sum()))]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library = Tokenizer.from_file(path)
        self._normalize = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        vocab = spec["model"]["vocab"]
        self._end = spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = special
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

        size = max([*vocab.values(), *special.values()]) + 1
        names = [""] * size
        for token, i in [*vocab.items(), *special.items()]:
            names[i] = token
        self.tokens = pa.array(names)
        self._inner = np.full(0x200, -1, dtype=np.int64)
        self._final = np.full(0x200, -1, dtype=np.int64)
        for code in range(0x200):
            self._inner[code] = vocab.get(chr(code), -1)
            self._final[code] = vocab.get(chr(code) + self._end, -1)

        self._size = size
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks, self._made = keys[order], order.astype(np.int64), made[order]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._lengths = np.zeros(0, np.int64)
        self._starts = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _look_up(self, symbols: np.ndarray, piece: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the pairs that begin at `where`, and their place among the sorted keys."""
        after = np.minimum(where + 1, len(symbols) - 1)
        key = symbols[where] * self._size + symbols[after]
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        known = (after > where) & (piece[after] == piece[where]) & (self._keys[at] == key)
        return np.where(known, self._ranks[at], NO_RANK), at

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and each piece's number of tokens."""
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        piece = np.repeat(np.arange(len(pieces)), lengths)
        symbols = self._inner[codes]
        last = np.cumsum(lengths) - 1
        symbols[last] = self._final[codes[last]]
        known = symbols >= 0  # a symbol outside the vocabulary has no token
        symbols, piece = symbols[known], piece[known]

        done_ids, done_piece = [], []
        rank, at = self._look_up(symbols, piece, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            counts = np.diff(np.append(first, len(symbols)))
            lowest = np.repeat(lowest, counts)
            open_ = lowest < NO_RANK
            done_ids.append(symbols[~open_])
            done_piece.append(piece[~open_])
            take = open_ & (rank == lowest)
            # in a run such as "aaa" the pairs overlap: take every other one, from the left
            begins = take.copy()
            begins[1:] &= ~take[:-1]
            run = np.maximum.accumulate(np.where(begins, np.arange(len(take)), 0))
            take &= (np.arange(len(take)) - run) % 2 == 0
            chosen = np.flatnonzero(take)
            symbols[chosen] = self._made[at[chosen]]
            open_[chosen + 1] = False
            symbols, piece, rank, at, take = symbols[open_], piece[open_], rank[open_], at[open_], take[open_]
            # only the pairs next to a merged symbol have changed
            changed = take.copy()
            changed[:-1] |= take[1:]
            changed = np.flatnonzero(changed)
            rank[changed], at[changed] = self._look_up(symbols, piece, changed)
        if not done_ids:
            return np.zeros(0, np.int32), np.zeros(len(pieces), np.int64)
        ids, piece = np.concatenate(done_ids), np.concatenate(done_piece)
        order = np.argsort(piece, kind="stable")
        return ids[order].astype(np.int32), np.bincount(piece, minlength=len(pieces))

    def _merge_distinct(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As merge(), with the work done once for equal pieces."""
        number = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        ids, counts = self.merge(list(number))
        which = np.fromiter(map(number.__getitem__, pieces), np.int64, len(pieces))
        return _gather(ids, np.cumsum(counts) - counts, counts, which), counts[which]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and each word's number of tokens, for words without special strings or white space."""
        text = self._normalize(" ".join(words))
        gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) == 32)
        if len(gaps) != len(words) - 1:
            return self._encode_each(words)
        pieces = self._split(text)
        ids, counts = self._merge_distinct([p for p, _ in pieces])
        word = np.searchsorted(gaps, np.array([at for _, (at, _) in pieces], dtype=np.int64))
        return ids, np.bincount(word, counts, minlength=len(words)).astype(np.int64)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As _encode_words(), with every word normalised and split by itself: it may hold white space."""
        pieces = [[p for p, _ in self._split(self._normalize(w))] for w in words]
        ids, counts = self._merge_distinct([p for word in pieces for p in word])
        word = np.repeat(np.arange(len(words)), [len(p) for p in pieces])
        return ids, np.bincount(word, counts, minlength=len(words)).astype(np.int64)

    def _encode_special(self, word: str) -> np.ndarray:
        parts = [np.array([self._special[p]], np.int32) if p in self._special else self._encode_each([p])[0]
                 for p in self._special_pattern.split(word) if p]
        return np.concatenate(parts)

    def _learn(self, words: list[bytes]) -> None:
        plain, spaced, special = {}, {}, {}
        for word in words:
            text = word.decode()
            if "<" in text and self._special_pattern and self._special_pattern.search(text):
                special[word] = text
            elif not text.isascii() and WHITE_SPACE.search(text):
                # words of a batch are told apart by the spaces between them
                spaced[word] = text
            else:
                plain[word] = text
        found = [encode(list(part.values())) for encode, part in
                 ((self._encode_words, plain), (self._encode_each, spaced)) if part]
        odd = [self._encode_special(t) for t in special.values()]
        lengths = np.concatenate([self._lengths, *[n for _, n in found], np.array([len(o) for o in odd], np.int64)])
        for i, w in enumerate([*plain, *spaced, *special], start=len(self._known)):
            self._known[w] = i
        self._ids = np.concatenate([self._ids, *[ids for ids, _ in found], *odd])
        self._lengths, self._starts = lengths, np.cumsum(lengths) - lengths

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and each text's number of tokens."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        split = [t.split() for t in texts]
        words = [w for s in split for w in s]
        new = list(dict.fromkeys(w for w in words if w not in self._known))
        if new:
            self._learn(new)
        known = self._known
        index = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        per_text = np.append(0, np.cumsum([len(s) for s in split])).astype(np.int64)
        ends = np.append(0, np.cumsum(self._lengths[index]))
        return _gather(self._ids, self._starts, self._lengths, index), np.diff(ends[per_text])


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def encode(text: Column, vocabulary_path: str) -> Column:
    """array<int> of token ids of each whole text, without added special tokens; empty for a NULL or empty text."""
    def ids(texts: pa.Array) -> pa.Array:
        bpe = load(vocabulary_path)
        found, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, data, offsets in blocks(texts):
            whole = data.tobytes()
            part, n = bpe.encode([whole[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            found.append(part)
            counts.append(n)
        release_memory()  # what the last batch took
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)),
                                        pa.array(np.concatenate(found)))

    return F.arrow_udf(ids, ArrayType(IntegerType()))(text)


def decode(ids: Column, vocabulary_path: str) -> Column:
    """Text of each list of ids, special tokens included: this vocabulary has no decoder, so tokens stand apart.

    A NULL list gives an empty text.
    """
    def text(lists: pa.Array) -> pa.Array:
        release_memory()
        tokens = load(vocabulary_path).tokens
        parts = []
        for at in range(0, len(lists), 256):
            part = lists.slice(at, 256)
            start = part.offsets[0].as_py()
            offsets = pa.array(part.offsets.to_numpy() - start)
            values = tokens.take(part.values.slice(start, int(offsets[-1].as_py())))
            parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, values), " "))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    # the coalesce also keeps Spark from encoding a second time inside this function's own pass
    return F.arrow_udf(text, StringType())(F.coalesce(ids, F.array().cast("array<int>")))


def encoded_documents(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    The vocabulary defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = read_table(spark, base_dir, "documents").select("doc_id", encode(F.col("text"), path).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"))
