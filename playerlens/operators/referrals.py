"""Referral chains between players: depth, top referrer and downline size.

Depth and root come from pointer jumping: every unresolved player keeps a
pointer and a distance; each round either lands on a resolved player (and
inherits its root and depth) or doubles its pointer by joining the pointer's
own pointer. A chain of length L resolves in about log2(L) rounds, so the
number of distributed joins grows with the logarithm of the longest chain,
not with the number of players. Players still unresolved after
log2(players) + 2 rounds sit on, or lead into, a cycle.

Downline sizes double their reach in the same way: a player who knows the size
of the next 2^k levels below adds the sizes of those exactly 2^k levels down.
Grouping them by that ancestor aggregates partially in every map task, so a
referrer with a huge downline is never a single hot group. Every round is stored
in the shared work folder, so a lost executor recomputes one round, not the walk.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.session import stored_step


def referral_links(fact_user: DataFrame) -> DataFrame:
    """(user_id, ref): the referrer when it is another known player, else NULL."""
    users = fact_user.select("user_id", "parent_user_id")
    known = fact_user.select(F.col("user_id").alias("_known"))
    linked = users.join(known, users["parent_user_id"] == known["_known"], "left")
    ref = F.when(F.col("_known").isNotNull() & (F.col("_known") != F.col("user_id")), F.col("_known"))
    return linked.select("user_id", ref.alias("ref"))


def resolve_roots(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(user_id, ref, depth, root_user_id); NULL depth and root on or into a cycle."""
    links = stored_step(links)
    n = links.count()
    rounds = max_rounds if max_rounds is not None else int(math.ceil(math.log2(max(n, 2)))) + 2
    resolved = stored_step(links.where(F.col("ref").isNull()).select(
        "user_id", F.lit(0).cast("bigint").alias("depth"), F.col("user_id").alias("root_user_id")))
    active = stored_step(links.where(F.col("ref").isNotNull()).select(
        "user_id", F.col("ref").alias("jump"), F.lit(1).cast("bigint").alias("dist")))
    for _ in range(rounds):
        if active.isEmpty():
            break
        r = resolved.select(F.col("user_id").alias("_r"), F.col("depth").alias("_d"), F.col("root_user_id").alias("_root"))
        hit = active.join(r, active["jump"] == r["_r"], "left")
        newly = hit.where(F.col("_r").isNotNull()).select(
            "user_id", (F.col("dist") + F.col("_d")).alias("depth"), F.col("_root").alias("root_user_id"))
        pending = hit.where(F.col("_r").isNull()).select("user_id", "jump", "dist")
        t = active.select(F.col("user_id").alias("_t"), F.col("jump").alias("_tj"), F.col("dist").alias("_td"))
        jumped = pending.join(t, pending["jump"] == t["_t"], "inner").select(
            "user_id", F.col("_tj").alias("jump"), (F.col("dist") + F.col("_td")).alias("dist"))
        resolved = stored_step(resolved.unionByName(newly))
        active = stored_step(jumped)
    out = links.join(resolved, "user_id", "left")
    return out.select("user_id", "ref", "depth", "root_user_id")


def downline_sizes(resolved: DataFrame) -> DataFrame:
    """(user_id, downline) for resolved players: descendants whose chain passes through them."""
    sizes = stored_step(resolved.where(F.col("depth").isNotNull()).select(
        "user_id", F.col("ref").alias("jump"), F.lit(1).cast("bigint").alias("size")))
    while not sizes.where(F.col("jump").isNotNull()).isEmpty():
        below = sizes.where(F.col("jump").isNotNull()).groupBy(F.col("jump").alias("_top")).agg(F.sum("size").alias("_more"))
        above = sizes.select(F.col("user_id").alias("_at"), F.col("jump").alias("_next"))
        joined = sizes.join(below, sizes["user_id"] == below["_top"], "left").join(above, F.col("jump") == F.col("_at"), "left")
        sizes = stored_step(joined.select("user_id", F.col("_next").alias("jump"), (F.col("size") + F.coalesce("_more", F.lit(0))).alias("size")))
    return sizes.select("user_id", (F.col("size") - 1).alias("downline"))


def referral_depth(fact_user: DataFrame) -> DataFrame:
    """Per known player: depth, top referrer and downline size (NULL depth and root on cycles)."""
    resolved = resolve_roots(referral_links(fact_user))
    sizes = downline_sizes(resolved)
    out = resolved.join(sizes, "user_id", "left")
    return out.select(
        "user_id", "depth", "root_user_id",
        F.coalesce(F.col("downline"), F.lit(0)).cast("bigint").alias("downline"),
    )
