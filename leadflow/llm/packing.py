"""Batches of similar length for training, with the least possible padding.

A batch is padded to the upper length of its bucket. The bucket bounds come
from dynamic programming over the histogram of all lengths, which finds the
`BUCKETS` bounds with the smallest total padding. The histogram holds every
length that occurs. D different lengths take at least D * D / 2 tokens, so it
grows no faster than the square root of the corpus, and two numbers for each
length are all that leaves the executors.

Inside a bucket of length L, batches hold floor(TOKEN_BUDGET / L) documents,
at least one: a document longer than the budget is a batch alone, never cut.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from leadflow.llm.numbering import number_rows
from leadflow.session import ensure_checkpoint_dir, limit_batches
from leadflow.sources.tables import read_table

BUCKETS = 16
TOKEN_BUDGET = 65_536

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def text_length(text: Column, ranks_path: str) -> Column:
    """Number of tokens of each whole text under a rank file; 0 for NULL."""
    def count(texts: pa.Array) -> pa.Array:
        encode = _encoding(ranks_path).encode_ordinary
        return pa.array([len(encode(t)) if t else 0 for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, LongType())(text)


def best_bounds(length: np.ndarray, count: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most `buckets` buckets with the least padding, for different lengths in ascending order.

    The longer the last length of a bucket, the later the best start of that bucket. So the best start for the
    middle length halves the search for the lengths on either side.
    """
    n = len(length)
    if n == 0:
        return []
    rows, tokens = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * length))
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64)
        spans = [(1, n, 0, n - 1)]
        while spans:
            low, high, first, last = spans.pop()
            if low > high:
                continue
            end = (low + high) // 2
            start = slice(first, min(last, end - 1) + 1)
            padded = cost[start] + (rows[end] - rows[start]) * float(length[end - 1]) - (tokens[end] - tokens[start])
            best = int(np.argmin(padded))
            new[end], choice[end] = padded[best], first + best
            spans += [(low, end - 1, first, first + best), (end + 1, high, first + best, last)]
        cost = new
        choices.append(choice)
    bounds, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        bounds.append(int(length[end - 1]))
        end = int(choice[end])
    return bounds[::-1]


def pack(lengths: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", buckets: int = BUCKETS,
         token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """Add bucket_length, batch and place to rows that carry their length.

    `batch` numbers the batches inside a bucket and `place` the rows inside a batch, both from 0. A NULL
    length counts as 0. Rows of length 0 go to the first bucket. Repeated rows and NULL ids are packed as they are.
    Columns of `lengths` that are named like the added ones are replaced.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    rows = lengths.withColumn(length_col, F.coalesce(F.col(length_col), F.lit(0)).cast("long")).checkpoint()
    histogram = rows.groupBy(F.col(length_col).alias("length")).agg(F.count("*").alias("n")).orderBy("length").toArrow()
    bounds = best_bounds(histogram["length"].to_numpy(), histogram["n"].to_numpy(), buckets)
    bucket = F.coalesce(*[F.when(F.col(length_col) <= b, F.lit(max(b, 1))) for b in bounds], F.lit(None)).cast("long")
    numbered = number_rows(rows.withColumn("bucket_length", bucket), "bucket_length", id_col, "_slot")
    size = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket_length"))).cast("long")
    return (numbered.withColumn("batch", F.floor(F.col("_slot") / size).cast("long"))
            .withColumn("place", (F.col("_slot") % size).cast("int")).drop("_slot"))


def pack_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, bucket_length, batch, place) for every row of `docs`.

    The rank file defaults to byte_bpe_50k.tiktoken in the folder named by TOKENIZER_DIR.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(docs.select("doc_id", text_length(F.col("text"), ranks_path).alias("n_tokens")))


def document_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training batch of every document."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def pack_kept(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training batch of every row of `docs`."""
    limit_batches(spark)
    return pack_documents(docs)
