"""All stages of the corpus pipeline on rows built here, with columns of any name and on an empty table."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the stages could use for columns of their own.
OWN = ("_hash", "_secrets", "_rows", "_key", "_all", "_rank", "_own", "_copy", "own", "row", "key", "rank", "copy", "secrets", "text_hash", "found", "clean", "rows", "all", "id", "path", "fp")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(lang, rng):
    """A made-up text in a made-up language."""
    syllables = {"aa": ["ka", "to", "mi", "lo", "ne"], "bb": ["sch", "en", "ung", "ver", "ge"]}[lang]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(40))


def tables(spark, folder, docs, items):
    spark.createDataFrame(docs, SCHEMA).select("*", *[F.concat(F.lit(f"{name} of "), "doc_id").alias(name) for name in OWN]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_documents_go_through_all_stages(spark, scratch):
    rng = random.Random(6)
    docs = [(k, invented(lang, rng), lang, f"s{k % 3}") for k in range(120) for lang in [["aa", "bb"][k % 2]]]
    item = invented("aa", rng)
    key = hashlib.sha1(b"made up for this test, no real credential").hexdigest()
    docs += [(200, docs[0][1], "aa", "s0"), (201, f"{docs[4][1]} {item}", "aa", "s1"), (202, f'{invented("aa", rng)} api_key = "{key}"', "aa", "s2"), (203, "12 34 %", None, "s0"), (204, None, "aa", None)]
    tables(spark, scratch, [(*d, len(d[1] or "")) for d in docs], [(1, item)])
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not {200, 201, 203, 204} & set(found)
    assert all(r[name] == f"{name} of {k}" for k, r in found.items() for name in OWN)
    texts = {d[0]: d[1] for d in docs}
    assert all(r["text"] == texts[k] and r["copies"] > 0 for k, r in found.items() if k != 202)
    # Stages before the mix keep every clean document.
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
    left = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(left) == set(range(120)) | {202} and key not in left[202]


def test_an_empty_table_goes_through_all_stages(spark, scratch):
    tables(spark, scratch, [], [])
    found = corpus_pipeline.run(spark, scratch)
    assert found.count() == 0 and set(OWN) <= set(found.columns)
