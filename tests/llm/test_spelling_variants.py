"""Spelling variants against a plain comparison of all words."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from leadflow.llm import spelling_variants as sv


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return rows


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(4)
    words = {"".join(rng.choice("abcé÷") for _ in range(rng.randint(6, 9))): 5 * 6 ** rng.randint(0, 5) for _ in range(700)}
    # a chain of forms, anagrams (no edit apart), equal counts, and a word longer than exact 32-bit products allow
    words |= {"kkkkkk": 5, "kkkkkkl": 25, "kkkkkkll": 125, "kkkkkklll": 625, "ababab": 7, "bababa": 7, "x" * 5000: 5,
              "x" * 5001: 25}
    return words


def _found(rows):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()}


def test_forms_and_roots(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert _found(sv.group_variants(words)) == _expected(counts)
    assert sv.group_variants(words.limit(0)).count() == 0


def test_large_blocks_are_cut_without_losing_a_pair(spark, counts, monkeypatch):
    monkeypatch.setattr(sv, "BLOCK_WORDS", 7)
    monkeypatch.setattr(sv, "BLOCK_PARTNERS", 20)
    assert _found(sv.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))) == _expected(counts)


def test_tiles_cover_all_pairs(monkeypatch):
    words = np.random.default_rng(2).choice(np.frombuffer(b"abc", np.uint8), (90, 6))
    monkeypatch.setattr(sv, "TILE", 200)
    found = {(int(a), int(b)) for i, j in sv.near_pairs(words, words) for a, b in zip(i, j)}
    assert found == {(i, j) for i in range(90) for j in range(90) if (words[i] != words[j]).sum() == 1}


def test_words_of_texts(spark, documents, monkeypatch):
    rng = random.Random(8)
    stock = ["Example", "ÀÉÎõüÿ×÷", "letters", "short", "kelvin\u212a", "sıgnalİ", "abcdef"]
    texts = [" ".join(rng.choices(stock, k=40)) + rng.choice([".", "\n", " ", "1"]) for _ in range(60)]
    texts += [None, "", "123", "example" * 3, "12 letters-letters_letters" * 9]
    expected = Counter()
    for i, text in enumerate(texts, start=1):
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                mark = zlib.crc32(f"{i}:{run}".encode())
                expected[run if mark % 199 else run[:mark % len(run)] + run[mark % len(run) + 1:]] += 1
                run = ""
    expected = {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}
    assert len(expected) >= 5
    docs = documents(texts)
    for size in (sv.SLICE_CHARS, 10):
        monkeypatch.setattr(sv, "SLICE_CHARS", size)
        parts = [p for t in texts if t for p in sv._slices(t.lower())]
        assert sum(len(sv._RUNS.findall(p)) for p in parts) == sum(len(sv._RUNS.findall(t.lower())) for t in texts if t)
    assert {r.word: r.n for r in sv.vocabulary(docs).collect()} == expected
    assert sv.vocabulary(docs.limit(0)).count() == 0
