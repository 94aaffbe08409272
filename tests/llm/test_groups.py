"""SimHash groups, components, decontamination and MinHash against brute-force versions on rows built here."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from playerlens.llm import decontaminate, minhash, simhash
from playerlens.operators.components import connected_components


def brute_groups(values, linked):
    """Values grouped by a union of all linked pairs."""
    group = {v: {v} for v in values}
    for a, b in itertools.combinations(values, 2):
        if group[a] is not group[b] and linked(a, b):
            group[a] |= group[b]
            for v in group[b]:
                group[v] = group[a]
    return {frozenset(g) for g in group.values()}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


@pytest.mark.parametrize("distance, crowded", [(2, 64), (2, 0), (3, 0)])
def test_links_connect_what_the_bit_distance_connects(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng, values = random.Random(distance), set()
    for _ in range(15):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(rng.randint(1, distance + 2)):
                value ^= 1 << rng.randrange(64)
    roots = {r["node"]: r["root"] for r in connected_components(simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), distance)).collect()}
    found = {}
    for v in values:
        found.setdefault(roots.get(v, v), set()).add(v)
    bits = (1 << 64) - 1
    assert {frozenset(g) for g in found.values()} == brute_groups(sorted(values), lambda a, b: ((a ^ b) & bits).bit_count() <= distance)


def test_fingerprint_is_the_majority_of_shingle_hashes(monkeypatch):
    text = "The quick\tbrown fox jumps over THE quick brown fox"
    words = ["the", "quick", "brown", "fox", "jumps over", "the", "quick", "brown", "fox"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(7)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
    assert simhash.fingerprint(text) == wanted
    monkeypatch.setattr(simhash, "BLOCK", 2)
    assert simhash.fingerprint(text) == wanted
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_one_document_of_each_group_stays(spark):
    same = "a b c d e f g h"
    rows = [(3, same, "x"), (2, same, "x"), (2, same, "x"), (9, None, "x"), (8, "", "x"), (None, "entirely different words here now", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    groups = simhash.near_duplicate_groups(docs.where("doc_id is not null")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in groups) == [(2, 2), (2, 2), (3, 2), (8, 8), (9, 8)]
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "8", "None"]
    assert simhash.near_duplicate_groups(docs.where("false")).count() == 0


def test_unlike_texts_with_null_or_equal_ids_all_stay(spark):
    copied, alone = "one two three four five", "six seven eight nine ten"
    rows = [(None, "red green blue"), (None, "north south east west"), (None, "north south east west"), (1, copied), (5, copied), (5, alone)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(None, "red green blue"), (None, "north south east west"), (1, copied), (5, alone)} and len(kept) == 4


def brute_hits(text, items, window):
    words = [w.decode() for w in decontaminate.words(text)]
    hit, found = set(), set()
    for item_id, item in items:
        own = [w.decode() for w in decontaminate.words(item)]
        for start in range(max(len(own) - window, 0) + 1 if own else 0):
            part = own[start:start + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [2_000_000, 60])
def test_contamination_equals_a_search_of_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    rng = random.Random(5)
    some = lambda n: [rng.choice(["Ab", "c", "dé", "7"]) for _ in range(n)]
    items = [(k, " ".join(some(rng.randint(0, 9)))) for k in range(12)] + [(3, "c c, c-c"), (50, None), (51, "...")]
    texts = ["; ".join(some(rng.randint(0, 40))) for _ in range(40)] + [None, "", "c c C\nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "items")
    found = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), window=4)
    rows = found.select("items", "contamination.n_words", decontaminate.hit_words().alias("n"), "contamination.items", "contamination.chars").collect()
    assert len(rows) == len(texts)
    for number, n_words, n_hit, ids, chars in rows:
        assert (n_words, n_hit, ids) == brute_hits(texts[number], items, 4)
        assert sum(len(decontaminate.words(texts[number][a:b])) for a, b in chars) == n_hit


def test_minhash_estimates_the_overlap_of_shingles():
    rng = random.Random(2)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(3000)]
    one, other = " ".join(words[:2000]), " ".join(words[1000:])
    assert abs(minhash.similarity(minhash.fingerprint(one), minhash.fingerprint(other)) - 996 / 2996) < 0.08
    assert minhash.similarity(minhash.fingerprint(one), minhash.fingerprint(" ".join(reversed(words)))) < 0.03
    short = minhash.fingerprint("a few words only")
    assert minhash.fingerprint(None) == minhash.fingerprint("") == "" and minhash.fingerprint("A few  words only") == short
    assert minhash.similarity(short, short) == minhash.similarity("", "") == 1 and minhash.similarity(short, "") == 0


def test_minhash_of_a_long_text_does_not_depend_on_blocks(monkeypatch):
    text = " ".join(str(k * k) for k in range(500))
    whole = minhash.fingerprint(text)
    monkeypatch.setattr(minhash, "BLOCK", 64)
    assert minhash.fingerprint(text) == whole


def test_minhash_of_texts_without_blanks():
    rng = random.Random(9)
    text = "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(400))
    other = "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(400))
    assert minhash.similarity(minhash.fingerprint(text), minhash.fingerprint(text[:-5] + other[:5])) > 0.9
    assert minhash.similarity(minhash.fingerprint(text), minhash.fingerprint(other)) < 0.1
