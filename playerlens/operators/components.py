"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.session import stored_step


def _stars(pairs: DataFrame) -> DataFrame:
    """Rows (a, b) with the least node among ``a`` and all of its ``b`` as ``m``."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns ``a``, ``b``) its component's least node.

    Alternates the large-star and small-star steps until the edges form one star
    per component, which takes about log(nodes) rounds for chains as for dense
    groups. The number of edges never grows. Every round is stored, so a
    lost executor costs one round at most.

    Returns ``node``, ``root``, one row per node. Edges with a null end and loops are ignored.
    """
    known = edges.where("a is not null and b is not null and a != b")
    current = stored_step(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both).where("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node that is least among its neighbours keeps the edges to larger ones through `large`.
        small = _stars(large.distinct())
        current = stored_step(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                              .union(small.select("a", F.col("m").alias("b")))
                              .where("a != b").distinct())
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
