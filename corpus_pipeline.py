"""From raw documents to a training mix: language, near-duplicates, benchmark passages, secrets, source weights.

Every stage takes (spark, docs, data folder) and returns the documents that go
on, with the columns of ``documents``; the last adds ``copies``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.llm import decontaminate, language, mixing, secrets, simhash
from playerlens.session import new_run_dir
from playerlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the labelled languages. Texts without letters and ambiguous ones go.

    If no document has a label, no language can be told, and all texts with letters stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_column(model, F.col("text"))
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"), found.alias("found"))
    return marked.where(~F.col("found.ambiguous")).select("own.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secrets.redact_secrets(docs, secrets.train_forest(secrets.starter_findings(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, and how often."""
    return mixing.apply_mix(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES, 1):
        table = os.path.join(folder, f"{k}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(table)
        docs = spark.read.parquet(table)
    return docs
