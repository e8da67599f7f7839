"""Token counts of whole texts, huge ones included, as the tokenizers library gives them.

Short texts are encoded in groups. If the vocabulary never joins white space to
what stands before it, a group is cut into words, and equal words are encoded
once.

A long text is encoded in overlapping chunks, so that memory depends on the
chunk and not on the text. Two chunks are spliced at a word that both encode
alike: same place, same tokens. Where such a word ends, both have a word
boundary, and since the splitting pattern looks back no further than the last
boundary, everything after it is encoded as it would be in the whole text. The
word must end well before the first chunk does, so that nothing cut off there
can have changed it. If an overlap holds no such word (a long run without
boundaries), it is doubled, up to both chunks becoming one.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from leadflow.llm.text_blocks import release_memory
from leadflow.sources.tables import read_table

CHUNK_CHARS = 60_000
OVERLAP_CHARS = 256
#: Longer than any special token and than what the splitting pattern looks ahead.
MARGIN_CHARS = 32
GROUP_CHARS = 500_000
#: Characters of texts whose words are looked up together: more of them repeat more words, but take more memory.
SHARED_CHARS = 8_000_000
#: Characters of different words that are encoded at a time.
WORDS_CHARS = 50_000
#: White space and what follows it. The control characters 1C to 1F are white space to Python, but not to vocabularies.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
LIMIT = 512


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """Tokenizer without truncation or padding; it keeps to the thread of its task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Chunk:
    """Tokens of text[start:end], with the place of every word."""

    def __init__(self, tokenizer, text: str, start: int, end: int):
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.start, self.end = start, min(end, len(text))
        self.ids = encoding.ids
        offsets = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2) + start
        words = np.array([-1 if w is None else w for w in encoding.word_ids], dtype=np.int64)
        new = np.ones(len(words), dtype=bool)
        new[1:] = (words[1:] != words[:-1]) | (words[1:] < 0)
        self.first = np.flatnonzero(new)
        self.last = np.append(self.first[1:], len(words))
        self.word_start, self.word_end = offsets[self.first, 0], offsets[self.last - 1, 1]


def _common_boundary(text: str, left: _Chunk, right: _Chunk, done: int) -> tuple[int, int] | None:
    """Token counts of both chunks up to the end of the first word that they encode alike."""
    places = {int(s): i for i, s in enumerate(right.word_start)}
    for i in range(int(np.searchsorted(left.word_start, right.start)), len(left.first)):
        start, end = int(left.word_start[i]), int(left.word_end[i])
        if end > left.end - MARGIN_CHARS:
            return None
        j = places.get(start)
        if (j is not None and left.last[i] > done and end > start and right.word_end[j] == end
                and not text[end - 1].isspace()
                and left.ids[left.first[i]:left.last[i]] == right.ids[right.first[j]:right.last[j]]):
            return int(left.last[i]), int(right.last[j])
    return None


def count_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of `text`, encoded in chunks of about `chunk` characters."""
    total, done = 0, 0
    left = _Chunk(tokenizer, text, 0, chunk)
    while left.end < len(text):
        shared = overlap
        while True:
            start = left.end - shared
            if start <= left.start:
                # twice as long each time, so that a text without boundaries takes linear time in all
                left = _Chunk(tokenizer, text, left.start, 2 * left.end - left.start)
                break
            right = _Chunk(tokenizer, text, start, left.end + chunk)
            found = _common_boundary(text, left, right, done)
            if found:
                total += found[0] - done
                left, done = right, found[1]
                break
            shared *= 2
    return total + len(left.ids) - done


def groups(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """Consecutive texts of about `chars` characters together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encodes_words_alone(tokenizer) -> bool:
    """Whether the tokens of a text are those of its words (see WORD), each encoded by itself."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = tokenizer.pre_tokenizer
    return (tokenizer.normalizer is None and isinstance(split, ByteLevel) and split.use_regex
            and not split.add_prefix_space
            and not any(t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content)
                        for t in tokenizer.get_added_tokens_decoder().values()))


def count_whole(tokenizer, texts: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_by_words(tokenizer, texts: list[str]) -> list[int]:
    """As count_whole(), with every different word encoded once."""
    number = defaultdict(count().__next__)
    found = [np.fromiter(map(number.__getitem__, WORD.findall(text)), np.int32) for text in texts]
    counts = [np.zeros(0, np.int64)]
    for words in groups(number, WORDS_CHARS):
        encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        counts.append(np.bincount(np.array(encoding.word_ids, dtype=np.int64), minlength=len(words)))
    counts = np.concatenate(counts)
    return [int(counts[words].sum()) for words in found]


def count_all(tokenizer, texts: Iterable[str | None]) -> np.ndarray:
    count_short, chars = ((count_by_words, SHARED_CHARS) if encodes_words_alone(tokenizer) else
                          (count_whole, GROUP_CHARS))
    counts = []
    for group in groups((text or "" for text in texts), chars):
        short = count_short(tokenizer, [text if len(text) <= CHUNK_CHARS else "" for text in group])
        counts += [count_long(tokenizer, text) if len(text) > CHUNK_CHARS else n
                   for text, n in zip(group, short, strict=True)]
    return np.array(counts, dtype=np.int64)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each whole text; 0 for a NULL or empty one. Special strings in a text count as their token."""
    def tokens(texts: pa.Array) -> pa.Array:
        found = count_all(load_tokenizer(tokenizer_path), (text.as_py() for text in texts))
        release_memory()
        return pa.array(found)

    return F.arrow_udf(tokens, LongType())(text)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds LIMIT tokens.

    The vocabulary defaults to byte_bpe_50k.json in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count(F.col("text"), path).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > LIMIT)
