"""Runnable jobs over a table folder: each applies one operator to the whole of its table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.llm import decontaminate, html_text, language, mixing, quality, search, secrets, simhash, warc
from playerlens.sources.tables import read_table


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that training never sees."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    apart = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = language.fit(docs.where(~apart))
    return docs.select("doc_id", apart.alias("held_out"), language.language_column(model, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (three-word shingles, two bits)."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat ten-word windows of benchmark items, and of how many items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, read_table(spark, data_dir, "benchmark"), window=10)
    hit = decontaminate.hit_words()
    return found.select("doc_id", "contamination.n_words", hit.alias("n_hit"), F.size("contamination.items").cast("bigint").alias("n_items"),
                        decontaminate.items_digest().alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token-like string of every document with the forest's verdict; the string itself is shown as a digest."""
    forest = secrets.train_forest(secrets.starter_findings(spark))
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"), forest)
    return found.select("doc_id", "start", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("sha256"), "chance", "is_secret")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    records = warc.read_archives(warc.write_archives(read_table(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with sources weighing 1, 2, 3 in turn."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality.fit(quality.labelled_sample(docs, labels, "quality"))
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), quality.score_column(model, F.col("text")).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)
