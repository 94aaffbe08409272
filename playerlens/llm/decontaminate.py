"""Benchmark decontamination: find the passages of test items that documents repeat.

Texts are compared as words of ASCII letters, digits and non-ASCII characters,
with A-Z in lower case. All windows of consecutive item words form one
Aho-Corasick automaton over word numbers, so a document is scanned once, word
by word, whatever the number of items. Matches are word ranges and can be
mapped back to characters of the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: One automaton holds the items of about so many characters (some 100 MB in each task); more items are scanned in blocks.
BLOCK_CHARS = 2_000_000

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_WORDS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
#: The automaton that this process used last.
_built: dict[str, tuple] = {}


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def build_automaton(items: list[tuple[int | None, str | None]], window: int) -> tuple[dict, ahocorasick.Automaton | None]:
    """Word numbers and the automaton of all windows; a match gives the window's length and item ids."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set] = {}
    for item_id, text in items:
        codes = tuple(numbers.setdefault(w, len(numbers) + 1) for w in words(text))
        for start in range(max(len(codes) - window, 0) + 1 if codes else 0):
            owners.setdefault(codes[start:start + window], set()).add(item_id)
    if not owners:
        return numbers, None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for codes, ids in owners.items():
        automaton.add_word(codes, (len(codes), tuple(ids)))
    automaton.make_automaton()
    return numbers, automaton


def scan(text: str | None, numbers: dict, automaton) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, the matched word ranges (first, past the last; merged) and the ids of the items found."""
    found = words(text)
    spans: list[tuple[int, int]] = []
    items: set = set()
    if automaton is not None and found:
        codes = tuple(map(numbers.get, found, (0,) * len(found)))
        for last, (length, ids) in automaton.iter(codes):
            items.update(ids)
            start, end = last + 1 - length, last + 1
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
    return len(found), spans, items


def character_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The characters (first, past the last) of the original text that word ranges cover."""
    places = [m.span() for m in WORD.finditer(text)] if spans else []
    return [(places[first][0], places[last - 1][1]) for first, last in spans]


_RANGES = "array<struct<first bigint, last bigint>>"
_HITS = f"struct<n_words bigint, words {_RANGES}, chars {_RANGES}, items array<bigint>>"


def hits_column(items: list[tuple[int | None, str | None]], text: Column, window: int) -> Column:
    """The scan of a text against one block of items, as a struct column."""
    shared, name = SparkSession.active().sparkContext.broadcast(items), uuid.uuid4().hex
    ranges = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    kind = pa.struct([("n_words", pa.int64()), ("words", ranges), ("chars", ranges), ("items", pa.list_(pa.int64()))])

    @F.arrow_udf(_HITS)
    def hits(texts: pa.Array) -> pa.Array:
        if name not in _built:
            _built.clear()
            _built[name] = build_automaton(shared.value, window)
        rows = []
        for item in texts:
            value = item.as_py()
            n, spans, ids = scan(value, *_built[name])
            rows.append({"n_words": n, "words": _as_rows(spans), "chars": _as_rows(character_spans(value or "", spans)),
                         "items": sorted(i for i in ids if i is not None)})
        return pa.array(rows, type=kind)

    return hits(text)


def _as_rows(spans: list[tuple[int, int]]) -> list[dict]:
    return [{"first": first, "last": last} for first, last in spans]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The items in blocks that one automaton can hold, each fetched on its own."""
    items = benchmark.select(F.col(item_col).cast("bigint").alias("i"), F.col(text_col).alias("t")).where("t is not null")
    n = (items.agg(F.sum(F.length("t"))).first()[0] or 0) // BLOCK_CHARS + 1
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(n)) == k).distinct()
        yield [(r["i"], r["t"]) for r in part.collect()]


def _merged(ranges: Column) -> Column:
    """Ranges in order, with overlapping and touching ones joined."""
    last = lambda done: F.element_at(done, -1)
    return F.aggregate(F.array_sort(ranges), F.array().cast(_RANGES), lambda done, x: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= x["first"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last(done)["first"].alias("first"), F.greatest(last(done)["last"], x["last"]).alias("last")))),
    ).otherwise(F.concat(done, F.array(x))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """All columns of ``docs`` and ``contamination``: what each document repeats of the benchmark.

    The struct has ``n_words``, ``words`` and ``chars`` (ranges hit, as word
    and as character positions), and ``items`` (sorted ids). An item shorter
    than ``window`` words is one window; an item without words never matches.
    Items that share an id count as one, and a null id is not listed. A null or
    empty document has no words and no hits. A column of ``docs`` named
    ``contamination`` is replaced.

    Items beyond one automaton are scanned in blocks; what the further blocks
    find is joined to the documents by the text's digest.
    """
    first, *others = _blocks(benchmark, item_col, item_text_col)
    found = docs.withColumn("contamination", hits_column(first, F.col(text_col), window))
    if not others:
        return found
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    more = reduce(DataFrame.union, [docs.select(digest.alias("_digest"), hits_column(block, F.col(text_col), window).alias("_hits"))
                                    .where(F.size("_hits.words") > 0).distinct() for block in others])
    more = more.groupBy("_digest").agg(*[F.flatten(F.collect_list(f"_hits.{part}")).alias(f"_{part}") for part in ("words", "chars", "items")])
    both = lambda part: F.concat(f"contamination.{part}", F.coalesce(f"_{part}", F.array()))
    return found.withColumn("_digest", digest).join(more, "_digest", "left").withColumn("contamination", F.struct(
        F.col("contamination.n_words").alias("n_words"), _merged(both("words")).alias("words"), _merged(both("chars")).alias("chars"),
        F.array_sort(F.array_distinct(both("items"))).alias("items"))).select(*[F.col(f"`{c}`") for c in found.columns])


def hit_words(contamination: str = "contamination") -> Column:
    """Number of words inside any matched range."""
    return F.aggregate(F.col(f"{contamination}.words"), F.lit(0).cast("bigint"), lambda n, x: n + x["last"] - x["first"])


def items_digest(contamination: str = "contamination") -> Column:
    """SHA-256 of the item ids found, sorted as text and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(F.col(f"{contamination}.items").cast("array<string>")), ","), 256)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10) -> DataFrame:
    """The documents that repeat no window of a benchmark item, with their columns unchanged."""
    kept = docs.columns
    marked = find_contamination(docs.withColumn("_own", F.struct(*[F.col(f"`{c}`") for c in kept])), benchmark, text_col=text_col, window=window)
    return marked.where(F.size("contamination.words") == 0).select("_own.*")
