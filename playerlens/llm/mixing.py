"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it. Among all rates that
give each source its target number of words, the ones closest to 1 (least
relative entropy) are ``min(cap, exp(l * size))`` with one multiplier ``l`` per
source. Newton steps on the convex dual find the multipliers; each step is one
aggregate over counts of equal sizes. The rates are then rounded into copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CAP = 3
#: Rows that one ranking holds at most on average; larger groups of equal size are split by hash.
GROUP_ROWS = 4096


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than space, tab, line feed, vertical tab, form feed and return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: int = CAP) -> DataFrame:
    """``source``, ``source_size``, ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total size. No target is above ``cap`` times its source's size; the
    excess goes to the others by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * cap).cast("double")
    everyone = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    full = F.col("full")
    open_level = (F.sum("source_size").over(everyone) - F.sum(F.when(full, limit).otherwise(0.0)).over(everyone)) / F.nullif(
        F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(everyone), F.lit(0.0))
    return (totals.withColumn("weight", weight).withColumn("full", limit <= level * F.col("weight"))
            .select("source", "source_size", F.when(full, limit).otherwise(open_level * F.col("weight")).alias("target")))


def balanced_rates(counts: DataFrame, targets: DataFrame, cap: int = CAP, tolerance: float = 1e-7, steps: int = 60) -> DataFrame:
    """``source`` and ``slope``: the rate of a document of that source is ``least(cap, exp(slope * size))``.

    ``counts`` has ``source``, ``size``, ``n``. Newton steps solve for all sources at
    once; a step that leaves the interval known to hold the solution halves it
    instead. The state stays a table, whatever the number of sources.
    """
    unit = F.greatest(F.col("source_size") / F.greatest("docs", F.lit(1)), F.lit(1.0))
    ratio = F.log(F.col("target") / F.col("source_size"))
    state = (targets.join(counts.groupBy("source").agg(F.sum("n").alias("docs")).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
             .where("source_size > 0 and target > 0")
             .select("source", "target", F.least(ratio, F.lit(0.0)).alias("low"), F.lit(1.0).alias("gap"),
                     F.greatest(F.lit(float(cap)), F.lit(1.0)).alias("c"), (ratio / unit).alias("slope"))
             .select("source", "target", "gap", "low", F.log("c").alias("high"), "slope").checkpoint())
    for _ in range(steps):
        rate = F.least(F.lit(float(cap)), F.exp(F.col("slope") * F.col("size")))
        words = F.col("n") * F.col("size") * rate
        sums = (counts.withColumnRenamed("source", "s").join(state, F.col("source").eqNullSafe(F.col("s")))
                .groupBy("source", "target", "low", "high", "slope")
                .agg(F.sum(words).alias("got"), F.sum(F.when(rate < cap, words * F.col("size")).otherwise(0.0)).alias("rise")))
        low = F.when(F.col("got") <= F.col("target"), F.col("slope")).otherwise(F.col("low"))
        high = F.when(F.col("got") >= F.col("target"), F.col("slope")).otherwise(F.col("high"))
        newton = F.col("slope") + F.log(F.col("target") / F.col("got")) * F.col("got") / F.nullif("rise", F.lit(0.0))
        inside = (newton > low) & (newton < high)
        gap = F.abs(F.col("got") / F.col("target") - 1)
        state = sums.select("source", "target", gap.alias("gap"), low.alias("low"), high.alias("high"),
                            F.when(gap <= tolerance, F.col("slope")).when(inside, newton).otherwise((low + high) / 2).alias("slope")).checkpoint()
        if not state.where(F.col("gap") > tolerance).head(1):
            break
    return state.select("source", "slope")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), cap: int = CAP) -> DataFrame:
    """One row per document: id, ``source``, ``text_hash``, ``size`` (words), ``source_size``, ``target``, ``rate``, ``copies``, ``taken`` (words).

    A document is taken 0 to ``cap`` times. Rounding runs through each source's
    documents in order of size, so a source misses its target by about one
    document, not by one for each. Reruns over the same rows agree. Null and
    empty texts have size 0 and are kept once; a null source is one source;
    repeated rows are documents of their own. Other columns are not looked at.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_hash"),
                        word_count(text_col).alias("size")).checkpoint()
    counts = sizes.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    targets = source_targets(counts.select("source", (F.col("n") * F.col("size")).alias("size")), weights, cap).checkpoint()
    slopes = balanced_rates(counts, targets, cap)
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    by_source = targets.join(slopes, same(targets, slopes), "left").select(targets["source"], "source_size", "target", "slope")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(F.least(F.lit(float(cap)), F.exp(F.col("slope") * F.col("size"))), F.lit(0.0)))
    groups = (counts.join(by_source, same(counts, by_source))
              .select(counts["source"].alias("group_source"), F.col("size").alias("group_size"), "n", "source_size", "target", rate.alias("rate")))
    extra = F.col("rate") - F.floor("rate")
    order = Window.partitionBy("group_source").orderBy(F.desc("group_size"))
    groups = groups.withColumn("phase", F.sum(F.col("n") * extra).over(order) - F.col("n") * extra + 0.5)
    parts = F.floor(F.col("n") / GROUP_ROWS) + 1
    placed = sizes.join(groups, sizes["source"].eqNullSafe(F.col("group_source")) & (F.col("size") == F.col("group_size")))
    placed = placed.withColumn("order", F.xxhash64("id", "text_hash")).withColumn("part", F.pmod("order", parts))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "id"))
    shifted = F.col("phase") + F.pmod(F.col("part") * 0.6180339887498949, F.lit(1.0))
    copies = F.floor("rate") + F.floor(shifted + F.col("rank") * extra) - F.floor(shifted + (F.col("rank") - 1) * extra)
    return (placed.withColumn("rank", rank).withColumn("copies", F.least(copies, F.lit(cap)).cast("int"))
            .select(F.col("id").alias(id_col), "source", "text_hash", "size", "source_size", "target", "rate", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
              weights: tuple[float, ...] = (1, 2, 3), cap: int = CAP) -> DataFrame:
    """The documents that the mix takes, with their columns and ``copies``, how often each is to be read.

    Documents taken 0 times are left out. Repeated rows share their copies out. A column named ``copies`` is replaced.
    """
    mixed = mix_sources(docs, id_col, text_col, source_col, weights, cap).select(
        F.xxhash64(F.struct(id_col), F.struct("source"), "text_hash").alias("key"), "copies").groupBy("key").agg(F.sum("copies").alias("all"), F.count("*").alias("rows"))
    own = [c for c in docs.columns if c.lower() != "copies"]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("own"), F.xxhash64(F.struct(id_col), F.struct(source_col), F.xxhash64(text_col)).alias("key"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy("rows"))
    share = F.floor(F.col("all") * F.col("rank") / F.col("rows")) - F.floor(F.col("all") * (F.col("rank") - 1) / F.col("rows"))
    return (keyed.join(mixed.where(F.col("all") > 0), "key").withColumn("rank", rank).withColumn("copies", share.cast("int"))
            .where("copies > 0").select("own.*", "copies"))
