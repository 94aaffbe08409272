"""Ranked lexical search: the best documents for each query, found by bounding ranges of documents.

The documents are cut into segments. A segment's posting lists hold, for every
query term, the documents with the term and the impact it has there, and a sparse
table tells the greatest impact in any range of a list. The search keeps ranges of
documents, the most promising first. The sum of a range's greatest impacts bounds
the score of every document in it. A range is split at the document with its
greatest impact, which is scored exactly, and ranges that can't reach the best
``k`` scores so far are left out.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playerlens.session import new_run_dir

#: Letters, digits and everything beyond ASCII make up terms; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or bytes([b]).isalnum() else 32 for b in range(256))
#: Queries are answered in blocks of about so many characters, each with one pass over the documents.
BLOCK_CHARS = 2_000_000
#: A segment is closed when it holds so many postings.
SEGMENT_POSTINGS = 1_000_000
#: So many ranges are split at once.
WIDTH = 256


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class Postings:
    """Posting lists laid end to end, with the position of the greatest impact in every range whose length is a power of two."""

    def __init__(self, counts: np.ndarray, at: np.ndarray, impact: np.ndarray, documents: int) -> None:
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        self.documents, self.impact = documents, np.append(impact, 0)
        self.keys = np.append(np.repeat(np.arange(len(counts)), counts) * documents + at, np.iinfo(np.int64).max)
        longest, rows = int(counts.max(initial=1)), [np.arange(len(at) + 1, dtype=np.int32)]
        while 2 ** len(rows) <= longest:
            half, last = 2 ** (len(rows) - 1), rows[-1]
            right = last[half:]
            left = last[:len(right)]
            rows.append(np.concatenate([np.where(self.impact[left] >= self.impact[right], left, right), last[len(right):]]))
        self.table = np.stack(rows)
        self.powers = np.frexp(np.arange(longest + 1))[1] - 1

    def peaks(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The position of the greatest impact from ``low`` to before ``high``; the position after all lists, with impact 0, for empty ranges."""
        size = high - low
        power = np.maximum(self.powers[size], 0)
        left, right = self.table[power, low], self.table[power, np.maximum(high - (1 << power), 0)]
        return np.where(size > 0, np.where(self.impact[left] >= self.impact[right], left, right), len(self.impact) - 1)

    def best(self, lists: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that include the ``k`` best and all that tie with the last of them; scores are above 0."""
        low, high = self.starts[lists][None, :], self.ends[lists][None, :]
        bound = (weights * self.impact[self.peaks(low, high)]).sum(1)
        found, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        while len(bound := bound[keep := bound >= least]):
            low, high = low[keep], high[keep]
            order = np.argpartition(-bound, WIDTH) if len(bound) > WIDTH else np.arange(len(bound))
            now, later = order[:WIDTH], order[WIDTH:]
            first, last = low[now], high[now]
            peak = self.peaks(first, last)
            strongest = (weights * self.impact[peak]).argmax(1)
            document = self.keys[peak[np.arange(len(now)), strongest]] - lists[strongest] * self.documents
            wanted = lists * self.documents + document[:, None]
            place = np.clip(np.searchsorted(self.keys, wanted), first, last)
            present = (place < last) & (self.keys[place] == wanted)
            found, scores = np.append(found, document), np.append(scores, (weights * self.impact[place] * present).sum(1))
            if len(scores) >= k:
                least = max(1, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
                found, scores = found[scores >= least], scores[scores >= least]
            # What stands before the document, then what stands after it.
            new_low, new_high = np.concatenate([first, place + present]), np.concatenate([place, last])
            bound = np.append(bound[later], (weights * self.impact[self.peaks(new_low, new_high)]).sum(1))
            low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
        return found[scores > 0], scores[scores > 0]


def _segments(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """The posting lists of the numbered terms, one row for each segment of documents."""
    id_type = to_arrow_type(docs.schema["id"].dataType)
    ints = pa.list_(pa.int32())
    schema = pa.schema([("documents", pa.int64()), ("words", pa.int64()), ("ids", pa.list_(id_type)), ("sizes", ints),
                        ("lists", ints), ("counts", ints), ("at", ints), ("times", ints)])

    def close(documents: int, words: int, ids: list, sizes: list[int], lists: list[int], at: list[int], times: list[int]) -> pa.RecordBatch:
        order = np.argsort(np.array(lists, dtype=np.int32), kind="stable")
        held, counts = np.unique(np.array(lists, dtype=np.int32), return_counts=True)
        columns = [documents, words, ids, sizes, held, counts.astype(np.int32), np.array(at, dtype=np.int32)[order], np.array(times, dtype=np.int32)[order]]
        return pa.RecordBatch.from_arrays([pa.array([c], type=t) for c, t in zip(columns, schema.types)], schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = numbers.get
        documents, words, ids, sizes, lists, at, times = 0, 0, [], [], [], [], []
        for batch in batches:
            for own, text in zip(batch["id"], batch["text"]):
                terms = terms_of(text.as_py())
                if not terms:
                    continue
                documents, words = documents + 1, words + len(terms)
                held = Counter(map(get, terms))
                held.pop(None, None)
                if held:
                    lists += held.keys()
                    times += held.values()
                    at += [len(ids)] * len(held)
                    ids.append(own.as_py())
                    sizes.append(len(terms))
                if len(lists) >= SEGMENT_POSTINGS:
                    yield close(documents, words, ids, sizes, lists, at, times)
                    documents, words, ids, sizes, lists, at, times = 0, 0, [], [], [], [], []
        if documents:
            yield close(documents, words, ids, sizes, lists, at, times)

    own = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(index, f"documents bigint, words bigint, ids array<{own}>, sizes array<int>, lists array<int>, counts array<int>, at array<int>, times array<int>")


def _best_of_segments(segments: DataFrame, queries: list[list[int]], documents: int, words: int, weights: dict[int, int], k: int) -> DataFrame:
    """``query`` (its number), ``id`` and ``score`` of each segment's best documents."""
    own = segments.schema["ids"].dataType.elementType
    schema = pa.schema([("query", pa.int32()), ("id", to_arrow_type(own)), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k_row in range(batch.num_rows):
                ids = batch["ids"][k_row].values
                sizes, lists, counts, at, times = (batch[c][k_row].values.to_numpy(zero_copy_only=False).astype(np.int64) for c in ("sizes", "lists", "counts", "at", "times"))
                if not len(at):
                    continue
                length = 25 + 75 * sizes * documents // words
                postings = Postings(counts, at, 1_000_000_000 * times // (1000 * times + 8 * length[at]), len(sizes))
                places = {int(term): n for n, term in enumerate(lists)}
                for number, terms in enumerate(queries):
                    held = Counter(places[t] for t in terms if t in places)
                    if not held:
                        continue
                    own_lists = np.fromiter(held, dtype=np.int64)
                    own_weights = np.array([weights[int(lists[n])] * times_asked for n, times_asked in held.items()], dtype=np.int64)
                    found, scores = postings.best(own_lists, own_weights, k)
                    names = ids.take(pa.array(found)).to_pylist()
                    ranked = sorted(zip(scores.tolist(), names), key=lambda r: (-r[0], r[1] is not None, r[1]))[:k]
                    if ranked:
                        yield pa.RecordBatch.from_arrays([pa.array([number] * len(ranked), pa.int32()), pa.array([n for _, n in ranked], schema.types[1]),
                                                          pa.array([s for s, _ in ranked], pa.int64())], schema=schema)

    return segments.mapInArrow(search, f"query int, id {own.simpleString()}, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best documents for every query: the query's id, ``rank`` (from 1), the document's id and ``score``.

    The score adds up, over a query's terms, the term's weight (greater for rarer
    terms) times its impact (more occurrences in a shorter text), all in whole
    numbers. Equal scores rank by ascending id. Every row counts as a document and
    every query row as a query, repeated ones too. Null and empty texts have no terms:
    they are never found, and as queries they find nothing. Other columns aren't looked at.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("own"), F.coalesce(query_text_col, F.lit("")).alias("text"))
    blocks = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    folder = new_run_dir(spark, "search")
    schema = f"{query_id_col} {queries.schema[query_id_col].dataType.simpleString()}, rank int, {id_col} {docs.schema[id_col].dataType.simpleString()}, score bigint"
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("own", "text"), F.lit(blocks)) == block).collect()
        terms = [terms_of(r["text"]) for r in rows]
        numbers = {term: n for n, term in enumerate(sorted({t for own in terms for t in own}))}
        table = os.path.join(folder, f"segments-{block}")
        _segments(texts, numbers).write.parquet(table)
        segments = spark.read.parquet(table)
        total = segments.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
        holding = (segments.select(F.explode(F.arrays_zip("lists", "counts")).alias("l")).groupBy(F.col("l.lists").alias("term"))
                   .agg(F.sum("l.counts").alias("n")).collect())
        documents, words = total["documents"] or 0, total["words"] or 1
        weights = {r["term"]: math.floor(1000 * math.log((2 * documents + 2) / (2 * r["n"] + 1))) for r in holding}
        best = _best_of_segments(segments, [[numbers[t] for t in own] for own in terms], documents, words, weights, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, r["own"]) for n, r in enumerate(rows)], f"query int, own {queries.schema[query_id_col].dataType.simpleString()}")
        (ranked.join(F.broadcast(names), "query").select(F.col("own").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
         .write.parquet(os.path.join(folder, f"best-{block}")))
    return spark.read.schema(schema).parquet(*[os.path.join(folder, f"best-{block}") for block in range(blocks)])
