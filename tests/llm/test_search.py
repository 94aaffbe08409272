"""Ranked search and spelling variants against brute force, and the quality classifier on texts it hasn't seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from playerlens.llm import quality, search, spelling


def ranked_by_hand(docs, queries, k):
    """Scores of every document for every query, by the formula."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, words = len(counted), sum(sum(c.values()) for _, c in counted)
    found = []
    for item, text in queries:
        scores = defaultdict(int)
        for term, asked in Counter(terms(text)).items():
            holding = [(i, c) for i, c in counted if term in c]
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * len(holding) + 1)))
            for i, c in holding:
                length = 100 - 75 + 75 * sum(c.values()) * total // words
                scores[i] += asked * weight * (1000000000 * c[term] // (1000 * c[term] + 8 * length))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        found += [(item, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(found)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)] + ["Über", "日本語", "it's", "A-B"]
    docs = [(k, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for k in range(700)]
    docs += [(1000 + k, "w3 w4 Same copies, w5") for k in range(40)] + [(2000, None), (2001, ""), (2002, " .,- "), (2003, "w9 " * 50_000)]
    queries = [(k, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for k in range(25)] + [(90, "SAME copies w4 w4"), (91, None), (92, "unheard"), (93, "über 日本語")]
    monkeypatch.setattr(search, "WIDTH", 8)
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("extra")).repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for block_chars in (2_000_000, 400):
        found = sorted(tuple(r) for r in search.rank_documents(frame, asked, k=10, block_chars=block_chars).collect())
        assert found == ranked_by_hand(docs, queries, 10)


def test_search_over_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.rank_documents(none, asked).count() == 0
    assert search.rank_documents(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter separates two words."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def variants_by_hand(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_variants_equal_brute_force(spark):
    rng = random.Random(8)
    made = {"".join(rng.choices("abeé", k=rng.randint(5, 7))): int(rng.paretovariate(0.4)) + 3 for _ in range(400)}
    made |= {"a" * 20: 5, "a" * 21: 11, "a" * 22: 30, "x" * 40: 9, "x" * 39 + "y": 4, "x" * 41: 100, "x" * 38 + "yy": 50}
    chain = {"zzzzz" + "q" * k: 4 * 2 ** k for k in range(12)}
    counts = made | chain
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    for per_node in (40_000, 30):
        found = spelling.group_variants(words, words_per_node=per_node).collect()
        assert sorted(map(tuple, found), key=lambda r: r[0]) == variants_by_hand(counts)
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße, straße STRAßE ÀÀÀÀÀ àààààà", None, "", "12345 kurz hello-hello", "x" * 100_000 + " hello", "日本語hello日本語"]
    found = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"), least_count=1).collect()
    assert {r["word"]: r["n"] for r in found} == {"straße": 3, "ÀÀÀÀÀ": 1, "àààààà": 1, "hello": 4, "x" * 100_000: 1}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(3)
    syllables = ["ta", "re", "mi", "son", "ket", "lu", "vor", "en"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    good = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    bad = lambda n: " ".join(f"{word().upper()}!!" for _ in range(n))
    rows = [(k, good(rng.randint(5, 300)) if k % 4 else bad(rng.randint(5, 300)), int(k % 4 > 0)) for k in range(1200)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(-1, None), (-2, ""), (None, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows if k < 800] + [(None, 1), (3, 1), (5000, 0)], "doc_id long, quality int")
    model = quality.fit(quality.labelled_sample(docs, labels, "quality"))
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", quality.score_column(model, F.col("text")).alias("score")).collect()}
    unseen = [(scores[k], q) for k, _, q in rows if k >= 800]
    assert sum((s >= 0.5) == bool(q) for s, q in unseen) / len(unseen) > 0.97
    assert scores[-1] == scores[-2] and 0 < scores[-1] < 1


def test_quality_with_one_label_or_none(spark):
    docs = spark.createDataFrame([(k, f"text number {k}") for k in range(20)], "doc_id long, text string")
    for labelled, low, high in (([(k, 1) for k in range(20)], 0.9, 1), ([(1, None)], 0.5, 0.5)):
        labels = spark.createDataFrame(labelled, "doc_id long, quality int")
        model = quality.fit(quality.labelled_sample(docs, labels, "quality"))
        assert all(low <= r[0] <= high for r in docs.select(quality.score_column(model, F.col("text"))).collect())
