"""SimHash near-duplicates, found with pigeonring filtering.

A fingerprint has 64 bits. Bit ``i`` is 1 if it is set in more than half of the
hashes of the text's word shingles. Two fingerprints are linked if they differ
in at most ``max_distance`` bits (d). Cut the bits into a ring of d + 1
segments: a linked pair then has a segment from which, for every length l, the
next l segments together differ in at most l * d / (d + 1) bits, so in l - 1 at
most. The first segment of such a chain is equal, and the second differs in one
bit at most, so one of its halves is equal too. Those equal bits are the join
key; the budgets of the longer chains prune the candidates, and the full bit
distance decides.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.operators.components import connected_components

BITS = 64
#: Shingles hashed at once; bounds the memory of a long text.
BLOCK = 1 << 16
#: A key shared by more fingerprints than this is linked through shared neighbours, not pair by pair.
CROWDED = 64

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of one text as an unsigned number; 0 for a null text or one without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros((8, 8), dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + size - 1]
        grams = zip(*(part[k:] for k in range(size)))
        hashes = np.fromiter((digest(join(g), 42) for g in grams), dtype=">u8", count=len(part) - size + 1)
        columns = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[k] += np.bincount(columns[:, k], minlength=256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(ones.reshape(-1) * 2 > total).tobytes(), "big")


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint as a (signed) bigint column."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(values.view(np.int64))

    return simhash(text)


def _mask(start: int, length: int) -> int:
    """Bits ``start`` to ``start + length`` from the top, as a signed 64-bit number."""
    value = ((1 << length) - 1) << (BITS - start - length)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _differing(mask: int) -> Column:
    return F.bit_count(F.col("x").bitwiseAND(F.lit(mask).cast("bigint")))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda x, y: x | y, conditions)


def links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values ``fp`` that connect all fingerprints within ``max_distance`` bits.

    Every pair returned is within the distance. Fingerprints of a crowded key
    are joined to the least fingerprint of each shared neighbourhood, which
    keeps the same groups connected without listing all pairs.
    """
    if max_distance == 0:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where("false")
    n = max_distance + 1
    edges = [round(k * BITS / n) for k in range(n + 1)]
    segments = [(edges[k], edges[k + 1] - edges[k]) for k in range(n)]
    keys, chains = [], []
    for i in range(n):
        start, length = segments[(i + 1) % n]
        half = length // 2
        for part in (_mask(start, half), _mask(start + half, length - half)):
            keys.append(_mask(*segments[i]) | part)
        chain, budgets = 0, []
        for k in range(n):
            chain |= _mask(*segments[(i + k) % n])
            budgets.append(_differing(chain) <= k)
        chains.append(reduce(lambda x, y: x & y, budgets))
    keyed = fingerprints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(k).cast("bigint")) for k in keys])).alias("slot", "bits"))
    sizes = keyed.groupBy("slot", "bits").agg(F.count("*").alias("members")).where("members > 1")
    shared = keyed.join(sizes, ["slot", "bits"]).checkpoint()

    few = shared.where(F.col("members") <= CROWDED)
    pairs = (few.select("slot", "bits", F.col("fp").alias("a"))
             .join(few.select("slot", "bits", F.col("fp").alias("b")), ["slot", "bits"])
             .where("a < b").withColumn("x", F.col("a").bitwiseXOR(F.col("b")))
             .where(_any([(F.col("slot").isin(2 * i, 2 * i + 1)) & chain for i, chain in enumerate(chains)]))
             .where(F.bit_count("x") <= max_distance).select("a", "b").distinct())
    return pairs.union(_crowded_links(shared.where(F.col("members") > CROWDED).select("fp").distinct(), max_distance))


def _crowded_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints through the values that lie between them, in steps linear in their number.

    Two fingerprints within d bits share a value within ceil(d / 2) bits of one
    and floor(d / 2) of the other. Values reached within floor(d / 2) by all
    members are at most d apart, so a star around their least member is made of
    true links; for an odd d the remaining bit is dropped on both sides in turn.
    """
    flips = F.array(*[F.lit(_mask(k, 1)).cast("bigint") for k in range(BITS)])
    hubs = fingerprints.select("fp", F.col("fp").alias("hub"), F.lit(-1).alias("dropped"))
    for _ in range(max_distance // 2):
        flipped = hubs.select("fp", F.explode(F.transform(flips, lambda bit: F.col("hub").bitwiseXOR(bit))).alias("hub"), "dropped")
        hubs = hubs.union(flipped).distinct()
    if max_distance % 2:
        hubs = hubs.select("fp", F.posexplode(F.transform(flips, lambda bit: F.col("hub").bitwiseAND(F.bitwise_not(bit)))).alias("dropped", "hub"))
    least = hubs.groupBy("hub", "dropped").agg(F.min("fp").alias("a"), F.count("*").alias("members")).where("members > 1")
    return (hubs.join(least, ["hub", "dropped"]).where("fp != a")
            .select("a", F.col("fp").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the least id among all documents that links connect,
    the document itself included. Texts that are null or hold no words have
    fingerprint zero and are linked like others; repeated rows stay repeated;
    null ids are kept and never become a component's id unless all of its ids
    are null. Other columns are not looked at.
    """
    ids = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    groups = ids.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    nodes = connected_components(links(groups.select("fp"), max_distance))
    members = nodes.join(groups, nodes["node"] == groups["fp"]).select("node", "root", "first_id")
    firsts = members.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = members.join(firsts, "root").select(F.col("node").alias("fp"), "linked_id")
    classes = groups.join(linked, "fp", "left").select("fp", F.coalesce("linked_id", "first_id").alias("component_id"))
    return ids.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without near-duplicates: each group leaves exactly one row, the first by id and then by text hash.

    All columns of ``docs`` are returned unchanged. Null ids come last. Rows
    with null or equal ids are told apart by their texts.
    """
    own = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    firsts = (docs.select(own.alias("own"), fingerprint_column(F.col(text_col), shingle_words).alias("fp"))
              .groupBy("fp").agg(F.min("own").alias("own")).checkpoint())
    nodes = connected_components(links(firsts.select("fp"), max_distance))
    kept = (firsts.join(nodes, firsts["fp"] == nodes["node"], "left").groupBy(F.coalesce("root", "fp").alias("root"))
            .agg(F.min("own").alias("own")).select("own"))
    # Rows with the same id and text are copies; one of them is taken before the join, so that many copies don't meet in one task.
    copies = Window.partitionBy("own").orderBy("own")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), own.alias("own"))
    return rows.withColumn("copy", F.row_number().over(copies)).where("copy = 1").join(kept, "own", "left_semi").select("row.*")
