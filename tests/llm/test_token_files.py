"""Token files: codes against a plain Huffman tree, and round trips through the files."""

import heapq
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm import token_files


def _tree_size(counts):
    heap, total = list(map(int, counts)), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


@pytest.mark.parametrize("n", [2, 3, 17, 400])
def test_code_lengths(n):
    counts = np.random.default_rng(n).geometric(0.01, n) ** 2
    free, limit = token_files.code_lengths(counts, 40), max(2, n.bit_length())
    assert (free * counts).sum() == _tree_size(counts)
    tight = token_files.code_lengths(counts, limit)
    assert tight.max() <= limit and (0.5 ** tight).sum() <= 1 and (tight * counts).sum() >= (free * counts).sum()


def test_limited_lengths_are_the_best():
    """All ways to give five symbols at most three bits."""
    counts = [1, 1, 2, 9, 40]
    from itertools import product
    best = min(sum(c * b for c, b in zip(counts, bits)) for bits in product((1, 2, 3), repeat=5)
               if sum(0.5 ** b for b in bits) <= 1)
    assert (token_files.code_lengths(np.array(counts), 3) * counts).sum() == best
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(9), 3)


@pytest.mark.parametrize("symbols", [1, 2, 3000])
def test_packed_ids_come_back(symbols, monkeypatch):
    monkeypatch.setattr(token_files, "PART_IDS", 1024)
    rng = np.random.default_rng(symbols)
    ids = np.sort(rng.choice(50_000, symbols, replace=False))
    weight = 1 / np.arange(1, symbols + 1) ** 2
    code = token_files.Code(ids, token_files.code_lengths((weight * 1e9).astype(np.int64) + 1))
    for n in (1, 255, 256, 257, 1024, 1025, 5000):
        row = rng.choice(ids, n, p=weight / weight.sum())
        assert (code.unpack(*code.pack(row), n) == row).all()


def _sample_texts():
    rng = random.Random(6)
    words = ["The", "don't", "it'S", "42nd", "ÀÉß", "naïve", "é", "10 km", " ", "😀", "a<|endoftext|>b", "<|x|>",
             "\x1c", "İI", "日本語", "--x--", "\x85", "ΑΣ", "²", "a\x00b", "x" * 900]
    return [None, "", " \n\t", *[rng.choice(["", " ", "\n"]) + rng.choice([" ", "  ", "\r\n", "\x0b"]).join(
        rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)]]


@pytest.mark.parametrize("remembered", [500_000, 5])
def test_ids_equal_the_library(remembered, monkeypatch, tmp_path, spark, documents):
    import pyarrow as pa
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = _sample_texts()
    expected = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    monkeypatch.setattr(token_files, "REMEMBERED", remembered)
    encoder = token_files.WordEncoder(path)
    for at in range(0, len(texts), 9):
        ids, lengths = encoder.encode(pa.array(texts[at:at + 9], pa.string()).fill_null(""))
        assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == expected[at:at + 9]

    docs = documents(texts).withColumn("start", F.lit("clash")).repartition(5)
    token_files.write_token_files(docs, path, str(tmp_path / "files"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_words_share_the_pieces_that_were_encoded():
    import pyarrow as pa
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode(pa.array(["Ära ära, ÄRA. 121", None, "It's ÷", "ÄRA<|endoftext|>"]).fill_null(""))
    assert set(encoder._memory._number) == {
        token_files.END, b".", b",", b"1", b"2", *(w.encode() for w in ("ära", "It's", "÷", "ÄRA<|endoftext|>"))}


def test_null_and_repeated_ids_and_no_rows(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = spark.createDataFrame([(7, "b"), (None, "a a"), (7, "b"), (7, None), (1, "c")], "doc_id int, text string")
    for name, docs in (("some", rows), ("none", rows.limit(0))):
        token_files.write_token_files(docs, path, str(tmp_path / name))
    found = token_files.read_token_files(spark, str(tmp_path / "some")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 7, 7, 7]
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
