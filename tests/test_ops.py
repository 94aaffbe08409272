"""History, publishing, referral walk and approximate reports."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from playerlens.operators import referrals as rf
from playerlens.plans import core, ops
from tests.compare import rows_of


def test_backfill_equals_single_dates(spark, sf001, scratch):
    hist = os.path.join(scratch, "history")
    got = ops.snapshot_backfill(spark, sf001, "2026-03-20", "2026-03-22", history_dir=hist)
    for d in ("2026-03-20", "2026-03-22"):
        single = ops.daily_snapshot(spark, sf001, d, dt.datetime(2026, 1, 1), os.path.join(scratch, "h" + d))
        a = got.where(F.col("as_of_date") == F.lit(dt.date.fromisoformat(d))).drop("loaded_at")
        assert rows_of(a.collect()) == rows_of(single.drop("loaded_at").collect())
    again = ops.snapshot_backfill(spark, sf001, "2026-03-20", "2026-03-23", history_dir=hist)
    assert again.groupBy("as_of_date", "user_id").count().where("count > 1").count() == 0
    assert again.select("as_of_date").distinct().count() == 4


def test_snapshot_leaves_out_later_registrations_and_is_idempotent(spark, sf001, scratch):
    hist = os.path.join(scratch, "history")
    first = ops.daily_snapshot(spark, sf001, "2026-03-31", history_dir=hist)
    second = ops.daily_snapshot(spark, sf001, "2026-03-31", history_dir=hist)
    assert rows_of(first.collect()) == rows_of(second.collect())
    assert first.where(F.to_date("register_time") > F.lit(dt.date(2026, 3, 31))).count() == 0
    over = core.user_overview(spark, sf001)
    kept = over.where(F.col("register_time").isNotNull() & (F.to_date("register_time") <= F.lit(dt.date(2026, 3, 31))))
    assert kept.count() == first.count()


def brute_depths(parent: dict[str, str | None]):
    out = {}
    for u in parent:
        seen, cur, depth = {u}, u, 0
        while parent.get(cur) is not None:
            cur = parent[cur]
            if cur in seen:
                depth = None
                break
            seen.add(cur)
            depth += 1
        out[u] = (depth, cur if depth is not None else None)
    down = {u: 0 for u in parent}
    for u, (d, _) in out.items():
        if d is None:
            continue
        cur = parent[u]
        while cur is not None:
            down[cur] += 1
            cur = parent[cur]
    return out, down


def test_referral_walk_matches_brute_force(spark):
    # A made-up referral graph: a chain, a fan-out, a cycle, a tail into the cycle, a self link, an unknown referrer.
    links = {"1": None, "2": "1", "3": "2", "4": "3", "5": "1", "6": "1", "7": "8", "8": "9", "9": "7",
             "10": "7", "11": "11", "12": "404", "13": "4"}
    users = spark.createDataFrame([(u, p) for u, p in links.items()], "user_id string, parent_user_id string")
    got = {r["user_id"]: r for r in rf.referral_depth(users).collect()}
    known = {u: (p if p in links and p != u else None) for u, p in links.items()}
    depth, down = brute_depths(known)
    for u in links:
        assert (got[u]["depth"], got[u]["root_user_id"]) == depth[u], u
        assert got[u]["downline"] == down[u], u


def test_referral_depth_on_tables(spark, sf01):
    got = ops.referral_depth(spark, sf01)
    users = core.fact_user(spark, sf01).select("user_id", "parent_user_id").collect()
    ids = {r["user_id"] for r in users}
    parent = {r["user_id"]: (r["parent_user_id"] if r["parent_user_id"] in ids and r["parent_user_id"] != r["user_id"]
                             else None) for r in users}
    depth, down = brute_depths(parent)
    rows = {r["user_id"]: r for r in got.collect()}
    assert {u: (r["depth"], r["root_user_id"]) for u, r in rows.items()} == depth
    assert {u: r["downline"] for u, r in rows.items()} == down


def test_daily_active_within_tolerance(spark, sf01):
    got = {r["biz_date"]: r for r in ops.daily_active_players_approx(spark, sf01).collect()}
    prof = core.load_mart(spark, sf01).profile.where(F.col("biz_date").isNotNull())
    exact = prof.groupBy("biz_date").agg(
        F.countDistinct(F.when(F.col("bet_cnt") > 0, F.col("user_id"))).alias("b"),
        F.countDistinct(F.when(F.col("recharge_cnt_success") > 0, F.col("user_id"))).alias("p")).collect()
    for r in exact:
        g = got[r["biz_date"]]
        assert abs(g["bettors"] - r["b"]) <= 0.05 * r["b"] and (r["b"] > 0 or g["bettors"] == 0)
        assert abs(g["payers"] - r["p"]) <= 0.05 * r["p"] and (r["p"] > 0 or g["payers"] == 0)


def test_stake_quantiles_ranks(spark, sf01):
    got = ops.stake_quantiles_approx(spark, sf01).collect()
    bets = core.fact_bet(spark, sf01).where(F.col("bet_amt_raw").isNotNull()).select("game_type", "bet_amt_raw").collect()
    by_type: dict = {}
    for r in bets:
        by_type.setdefault(r["game_type"], []).append(r["bet_amt_raw"])
    for r in got:
        stakes = sorted(by_type[r["game_type"]])
        n = len(stakes)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in stakes
            lo = sum(1 for s in stakes if s < v)
            hi = sum(1 for s in stakes if s <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r["game_type"], col)
    assert not any(math.isnan(r["p50"]) for r in got)
