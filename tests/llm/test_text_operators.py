"""The text operators against plain Python versions on small texts, odd ones included."""

import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadflow.llm import (html_text, html_training_pages, near_duplicates, packing, quality, repeated_passages, sharding,
                          similar_lines, suffix_arrays, token_counts, vector_search, word_bpe)
from leadflow.session import ensure_checkpoint_dir, limit_batches, stored

ODD = [None, "", "   \n\t ", "one", "a b c", "Straße é ñ 日本語 😀", "x" * 5000, "#$% | <b>\n\n#$% | <b>", "a\x00b \x1c c"]


def _prose(rng, words, vocabulary=3000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_prose(rng, rng.randint(5, 300)) for _ in range(60)]
    near = []
    for text in base[:25]:  # copies with some words changed
        words = text.split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    passage = _prose(rng, 60)
    shared = [f"{_prose(rng, 40)}\n{passage}\n{_prose(rng, 40)}" for _ in range(6)]
    return ODD + base + near + base[:10] + shared + ["la " * 200, ("tick tock\n" * 60)]


def test_counts_match_a_plain_count(documents, texts):
    rows = quality.with_counts(documents(texts)).collect()
    for row in rows:
        data = (row.text or "").encode()
        words = data.split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
        lines = [line for line in data.split(b"\n") if line.split()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum(data.count(c) for c in b"#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact():
    from math import comb
    for n, k, p in ((1, 0, 0.5), (50, 3, 0.1), (400, 2, 0.01), (30, 30, 0.2), (200, 150, 0.7)):
        exact = sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality.binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_cutoffs_need_proof_and_limit_false_rejections(spark):
    good, bad = np.zeros(1001), np.zeros(1001)
    good[0], good[300], bad[500] = 2000, 5, 300
    assert 300 < quality.choose_cutoff(good, bad, 0.01, 0.001) <= 500
    assert quality.choose_cutoff(good / 100, bad, 0.01, 0.001) is None  # too few labels to prove anything
    assert quality.choose_cutoff(np.zeros(1001), np.zeros(1001), 0.01, 0.001) is None


def test_few_labels_prove_a_cutoff_for_the_worst_rule(spark):
    def row(lang, label, symbols, capitals):
        return (lang, label, *{**dict.fromkeys(quality.COUNTS, 0), "n_words": 200, "word_chars": 1000, "n_lines": 5,
                               "n_symbols": symbols, "n_capitals": capitals}.values())

    rows = [row(lang, q, symbols + i % 5, 20 + i % 40) for lang in ("de", "en", "es", None)
            for q, symbols, n in ((1, 0, 100), (0, 150, 12), (None, 0, 300), (None, 150, 30)) for i in range(n)]
    rows += [row("fr", q, symbols, 20) for q, symbols, n in ((1, 0, 50), (0, 150, 12)) for _ in range(n)]
    counted = spark.createDataFrame(rows, "lang string, quality int, " + ", ".join(f"{c} long" for c in quality.COUNTS))
    verdict = quality.judge(counted, quality.fit_cutoffs(counted)).collect()
    assert len(verdict) == len(rows)
    for r in verdict:  # 50 good documents of "fr" prove nothing
        assert r.kept == (r.n_symbols < 100 or r.lang == "fr"), r


def test_quality_stage_with_no_rows_or_labels(spark, documents, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean = _prose(random.Random(1), 50)
    docs = documents([clean, "short", None]).withColumn("n_words", F.lit("clash"))
    kept = quality.drop_low_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and [r.n_words for r in kept.collect()] == ["clash"]
    assert quality.drop_low_quality(spark, docs.limit(0), str(tmp_path)).count() == 0


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups(documents, texts):
    sets = {i: _shingles(t) for i, t in enumerate(texts, start=1)}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in range(a + 1, len(texts) + 1):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates.group_near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in sets}
    assert near_duplicates.group_near_duplicates(documents([])).count() == 0


def test_similar_lines_are_listed_and_moved_once(spark, documents):
    texts = similar_lines._texts(documents(["a b c d e", "a b c d e f", "x y"]), "doc_id", "text")
    every, rank = similar_lines.scan_lines(texts)
    numbers = similar_lines._by_document(every.select(F.struct("id", "line").alias("at")))
    listed = similar_lines.list_lines(texts, numbers, rank)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # small lists would not be moved at all
    try:
        for settled, expected in ((None, [(1, 2)]), (every.where("id = 1"), [(1, 2)]), (every.where("id = 2"), [])):
            pairs = similar_lines.candidates(listed, settled and settled.select("id", "line"))
            assert [(r.a.id, r.b.id) for r in pairs.collect()] == expected
            plan = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
            assert "ReusedExchange" in plan or not expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    ensure_checkpoint_dir(spark)
    before = shuffled()
    rows = stored(spark.range(1000).repartition(3, "id"))
    assert not shuffled() - before
    assert rows.count() == rows.distinct().count() == 1000


def test_similar_lines(spark, documents):
    rng = random.Random(3)
    lines = [_prose(rng, rng.randint(1, 30), 400) for _ in range(80)]
    lines += [line.replace("w1", "v1", 1) for line in lines] + ["", " ", "only", "only"]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 6]) for i in range(0, len(lines), 6)] + [None, "", "\n\n"]
    # a large group of lines that are near copies of each other, but not all of them of the first
    stem = [f"s{i}" for i in range(20)]
    texts += ["\n".join(" ".join(stem[:i] + [f"d{doc}_{i}"] + stem[i + 1:] + [f"e{doc}"] * (i % 3)) for i in range(8))
              for doc in range(12)]
    seen, gone, total = [], {}, Counter()
    for doc, text in enumerate(texts, start=1):
        for number, line in enumerate((text or "").split("\n")):
            words = set(line.split())
            if words:
                total[doc] += 1
                if any(100 * len(words & s) >= 75 * len(words | s) for s in seen):
                    gone.setdefault(doc, []).append(number)
                seen.append(words)
    found = similar_lines.judge_lines(documents(texts)).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed) for r in found} == {
        d: (n, len(gone.get(d, []))) for d, n in total.items()}
    expected = {d: (n, gone.get(d, [])) for d, n in total.items()}
    for samples in (3, 1):  # with one sample, the full join has to find more of them
        found = similar_lines.repeated_lines(documents(texts), samples=samples).collect()
        assert {r.doc_id: (r.n_lines, sorted(r.removed)) for r in found} == expected
    kept = similar_lines.drop_repeated_lines(spark, documents(["a b\nc d", "c d", "c d\ne f", None]), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "a b\nc d"), (3, "e f"), (4, None)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 5000])
def test_links_of_near_copies_are_counted_without_pairs(documents, monkeypatch, block_bytes):
    monkeypatch.setattr(similar_lines, "COMPARED_BYTES", block_bytes)  # small blocks: a group is cut into many
    rng = random.Random(8)
    stem = [f"s{i}" for i in range(30)]
    lines = [" ".join(stem[:i % 30] + [f"d{i}"] + stem[i % 30 + 1:]) for i in range(150)]
    for _ in range(60):  # small groups, some of them similar to only a part of another
        words = _prose(rng, rng.randint(3, 25), 300).split()
        lines += [" ".join(words[i:]) for i in range(rng.randint(1, 5)) if words[i:]]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 4]) for i in range(0, len(lines), 4)]
    places, sets = {}, []
    for doc, text in enumerate(texts, start=1):
        for line in text.split("\n"):
            places.setdefault(frozenset(line.split()), doc)
            sets.append((doc, frozenset(line.split())))
    near = {x: [y for y in places if y != x and 100 * len(x & y) >= 75 * len(x | y)] for x in places}
    expected = {}
    for doc, words in sets:
        n, group = expected.get(doc, (0, doc))
        expected[doc] = n + len(near[words]), min(group, *(places[y] for y in [words, *near[words]]))
    found = similar_lines.judge_lines(documents(texts)).collect()
    assert {r.doc_id: (r.n_links, r.class_id) for r in found} == expected

    texts = similar_lines._texts(documents(texts), "doc_id", "text")
    every, rank = similar_lines.scan_lines(texts, grouped=True)
    firsts = similar_lines._first_lines(every)
    listed = similar_lines.list_lines(texts, similar_lines._by_document(firsts), rank)
    pairs = similar_lines.candidates(similar_lines.in_groups(listed, similar_lines.leading_lines(every, firsts)))
    assert pairs.count() < len(places) < sum(map(len, near.values())) / 50


def test_only_texts_that_change_are_sent_to_be_cut(spark, documents, monkeypatch):
    sent = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def counted(text, *_):
        sent.add(len(text) - text.null_count)
        return text.cast("string")

    passage = "".join(chr(97 + i * i % 23) for i in range(211))
    for module, name, stage, texts in (
            (similar_lines, "without_lines", similar_lines.drop_repeated_lines, ["a b\nc d", "c d\ne f", "g h", "i j"]),
            (repeated_passages, "whole_characters", repeated_passages.drop_repeated_passages,
             [f"{passage} {passage}", "g h", "i j", None])):
        monkeypatch.setattr(module, name, counted)
        before = sent.value
        assert len(stage(spark, documents(texts), "").collect()) == 4
        assert sent.value - before == 1


def test_texts_travel_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 3000).alias("text"))
    rows = F.arrow_udf(lambda text: pa.array([len(text)] * len(text), pa.int64()), "long")
    before = spark.conf.getAll.get(name)
    try:
        spark.conf.unset(name)
        limit_batches(spark)
        assert texts.select(F.max(rows("text"))).first()[0] < 2000
        spark.conf.set(name, "1m")
        limit_batches(spark)
        assert spark.conf.get(name) == "1m"
    finally:
        spark.conf.unset(name)
        if before:
            spark.conf.set(name, before)


def test_suffix_array_and_common_prefixes(monkeypatch):
    rng = random.Random(2)
    for case in range(300):
        monkeypatch.setattr(suffix_arrays, "SHORT", rng.choice([0, 1 << 18]))
        symbols = [rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 70))]
        text = np.array([*symbols, 0], dtype=np.uint8 if case % 2 else np.int32)
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        array = suffix_arrays.suffix_array(text)
        assert array.tolist() == order
        _, common = suffix_arrays.permuted_common_prefixes(text, array)
        for a, b in zip(order, order[1:]):
            assert common[b] == len(os.path.commonprefix([text[a:].tolist(), text[b:].tolist()]))


def _check_cuts(documents, texts):
    values = {i: (t or "").encode() for i, t in enumerate(texts, start=1)}
    windows = Counter(v[i:i + 200] for v in values.values() for i in range(len(v) - 199))
    found = repeated_passages.cut_repeated_passages(documents(texts)).select("doc_id", "cut.*").collect()
    assert len(found) == len(texts)
    for row in found:
        value = values[row.doc_id]
        covered = np.zeros(len(value) + 1, dtype=bool)
        for i in range(len(value) - 199):
            if windows[value[i:i + 200]] > 1:
                covered[i:i + 200] = True
        kept = bytes(b for b, c in zip(value, covered) if not c)
        spans = int((np.diff(np.append(0, covered.astype(int))) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept_bytes)) == (
            len(value), len(value) - len(kept), spans, kept)


def test_repeated_passages_to_the_byte(spark, documents, texts):
    _check_cuts(documents, texts)
    assert repeated_passages.drop_repeated_passages(spark, documents([]), "").count() == 0


def test_passage_in_many_documents_is_not_gathered_in_one_task(documents, monkeypatch):
    in_shard = repeated_passages.repeated_in_shard

    def limited(table):
        assert sum(map(len, table["bytes"].to_pylist())) < 30_000
        return in_shard(table)

    rng = random.Random(8)
    shared = _prose(rng, 60) + " é"
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 4_000)
    monkeypatch.setattr(repeated_passages, "repeated_in_shard", limited)
    _check_cuts(documents, [f"{_prose(rng, 30)} {shared}é {_prose(rng, 30)}" for _ in range(300)])


def test_token_counts(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = token_counts.load_tokenizer(path)
    cases = [*texts, "end <|endoftext|> of text"]
    found = documents(cases).select("doc_id", token_counts.token_count(F.col("text"), path).alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(cases, start=1)}


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k", "word_bpe_49k"])
def test_counts_by_words_are_those_of_whole_texts(vocabulary):
    """Made-up texts full of unusual white space and control characters."""
    tokenizer = token_counts.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], f"{vocabulary}.json"))
    rng = random.Random(6)
    parts = [" ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u180e", "\u2003", "\u200b", "\u3000",
             "a", "the", "é", "e\u0301", "I'll", "'s", "12", "½", "!?", "日本", "<|endoftext|>", "\0", "🙂"]
    texts = [None, "", " ", *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(3000))]
    assert token_counts.count_all(tokenizer, texts).tolist() == [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


def test_equal_words_are_encoded_once():
    class Recorder:
        """Passes everything on to the library and keeps the number of characters it was given to encode."""
        chars = 0

        def __getattr__(self, name):
            found = getattr(tokenizer, name)
            if not name.startswith("encode"):
                return found

            def encode(texts, **options):
                self.chars += sum(map(len, texts))
                return found(texts, **options)
            return encode

    tokenizer = token_counts.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    recorder, texts = Recorder(), ["one two three four " * 50] * 20
    assert token_counts.count_all(recorder, texts).tolist() == [len(tokenizer.encode(t)) for t in texts]
    assert 0 < recorder.chars < 40


def test_spliced_chunks_count_like_the_whole_text():
    tokenizer = token_counts.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    parts = ["<|endoftext|>", "  ", "\n\n", "a", "é", "'ll ", "x" * 90, " the", "!!", "12 ", "日本", " "]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(200))
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert token_counts.count_long(tokenizer, text, rng.choice([90, 200]), rng.choice([40, 70])) == whole


def test_word_bpe_matches_its_library(documents, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    cases = [*texts, "It's <|endoftext|>x<|startoftext|> WE'LL", "ΑΣ İ ﬁ aaaa aaaaa ½ é"]
    encoded = documents(cases).select("text", word_bpe.encode(F.col("text"), path).alias("ids"))
    for row in encoded.withColumn("back", word_bpe.decode(F.col("ids"), path)).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.back == library.decode(ids, skip_special_tokens=False)


def test_word_bpe_with_white_space_beyond_ascii():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, bpe = Tokenizer.from_file(path), word_bpe.WordBpe(path)
    # one word adds a gap and another takes one away
    for text in ("a \u00a0 middle 10\u00a0km b", "oui\u202f! \u3000 non <|endoftext|>\u00a0x \u2003y\u2003 fin", "middle 10 a"):
        ids, counts = bpe.encode([text.encode()])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and counts.tolist() == [len(ids)]


def test_shards_keep_equal_texts_together(documents):
    rng = random.Random(6)
    cases = [_prose(rng, rng.randint(1, 60)) for _ in range(400)] + ["copy of a text"] * 50 + [None, "", None]
    rows = sharding.assign_shards(documents(cases), shards=5).join(documents(cases), "doc_id").collect()
    load, slots, home = Counter(), {}, {}
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 8
        load[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert home.setdefault(r.text or "", r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(load) == 5 and max(load.values()) - min(load.values()) < 0.02 * sum(load.values())
    assert sharding.assign_shards(documents([])).count() == 0
    assert sharding.longest_first([5, 9, 1, 4], 2) == [1, 0, 0, 1]


def test_bucket_bounds_are_optimal():
    rng = random.Random(11)
    for _ in range(60):
        lengths = sorted(rng.sample(range(rng.choice([15, 200_000])), rng.randint(1, 11)))
        counts = np.array([rng.randint(1, 9) for _ in lengths])
        buckets = rng.randint(1, 5)

        def padding(bounds):
            return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))

        found = packing.best_bounds(np.array(lengths), counts, buckets)
        inner = min(buckets, len(lengths)) - 1
        assert len(found) <= buckets
        assert padding(found) == min(padding((*b, lengths[-1])) for b in combinations(lengths[:-1], inner))


def test_batches_keep_to_the_budget(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([0, 5, 17, 300, 2500])) for i in range(500)] + [(None, None)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), buckets=4, token_budget=2000).collect()
    assert len(packed) == len(rows)
    sizes = Counter((r.bucket_length, r.batch) for r in packed)
    assert all(n == 1 or n * length <= 2000 for (length, _), n in sizes.items())
    assert all(r.n_tokens <= r.bucket_length for r in packed)
    assert len({(r.bucket_length, r.batch, r.place) for r in packed}) == len(rows)
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_page_model_on_pages_it_has_not_seen():
    model = html_text.default_model()
    right = total = 0
    for page in html_training_pages.labelled_pages(80, seed=99):
        tree = html_text.PageTree(page)
        main = html_text.Forest([tree], model.known).marginals(model.weights, model.pair)[0] > 0.5
        right += sum(main[node] == tree.labels[node] for node, _ in tree.blocks)
        total += len(tree.blocks)
    assert right >= 0.98 * total


def test_messages_give_exact_marginals():
    from itertools import product
    tree = html_text.PageTree("<div><p>a</p><ul><li>b<li>c</ul></div>")
    names = sorted({f for n in range(len(tree.parents)) for f in tree.features(n)})
    rng = np.random.default_rng(1)
    weights, pair = rng.normal(size=len(names)), rng.normal(size=(2, 2))
    forest = html_text.Forest([tree], {f: i for i, f in enumerate(names)})
    own = np.bincount(forest.node, weights[forest.feature], minlength=len(tree.parents))
    total, main = 0.0, np.zeros(len(own))
    for labels in product((0, 1), repeat=len(own)):
        score = np.exp(own @ labels + sum(pair[labels[p], labels[i]] for i, p in enumerate(tree.parents) if p >= 0))
        total += score
        main += score * np.array(labels)
    assert forest.marginals(weights, pair)[0] == pytest.approx(main / total)


def test_main_text_of_pages(spark):
    pages = [None, "", "plain", "<article><h1>A &amp; B</h1><p>Some   text<br>here<p>More<script>x</script></article>"
             "<footer>No</footer>", "<nav><a href=x>Menu</a></nav>"]
    rows = spark.createDataFrame(list(enumerate(pages)), "i int, html string")
    found = dict(rows.select("i", html_text.main_text(F.col("html"))).collect())
    assert found[0] == found[1] == found[4] == "" and found[3] == "A & B\nSome text here\nMore"


def test_main_text_without_head_end_and_with_formulas():
    model = html_text.default_model()
    line = "The whole article stands here, with a sentence that is long enough to be read as its main text."
    article, text = f"<article><h1>Name</h1><p>{line} {line}<p>{line} {line}</article>", f"{line} {line}"
    for head in ("<title>T</title><meta charset=utf-8><noscript><img src=x></noscript><link href=x>", "<script>x</script>"):
        for between in ("", "<body>", "</head>", "</head><body>"):
            assert model.extract([f"<html><head>{head}{between}{article}"]) == [f"Name\n{text}\n{text}"]
    for page in (f"<html><head><title>T</title><b>{line}</b><title>U</title>", f"<head><title>T</title> {line}"):
        assert [found for _, found in html_text.PageTree(page).blocks] == [line]
    formula = "<math><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow></math>"
    assert [found for _, found in html_text.PageTree(f"<p>So {formula} holds.").blocks] == ["So E=m holds."]


def test_exact_search(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(300, 6)), np.repeat(rng.normal(size=(1, 6)), 40, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 6), (1050, []), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.whole_components(F.col("embedding")).alias("vector"))
    found = vector_search.search(table.where("vec_id % 50 = 0"), table).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 340, 50):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(340) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, start=1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_digest_of_left_bytes(documents):
    row = repeated_passages.cut_repeated_passages(documents(["short"])).select(F.sha2("cut.kept_bytes", 256)).first()
    assert row[0] == hashlib.sha256(b"short").hexdigest()
