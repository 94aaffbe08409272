"""Business reports against plain Python over the tables they are made from, and loads and releases that can be repeated."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playerlens.operators import contacts as ct
from playerlens.plans import core, ops, realtime, reports
from playerlens.plans import ingest as pi
from playerlens.plans.model import Mart, date_range
from playerlens.sources.specs import USER
from playerlens.sources.tables import RawExports, read_table
from tests.test_landing import write

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def profile(spark, odd):
    return core.load_mart(spark, odd).profile.where("biz_date is not null").collect()


def test_revisions_lead_to_the_totals_of_each_load_date(spark, odd):
    rows = [r.asDict() for r in reports.daily_total_revisions(spark, odd).collect()]
    totals = ("recharge_amt_success", "withdraw_amt_success", "bet_amt", "profit", "bonus_amt")
    raw = RawExports.load(spark, odd)
    for upto in (dt.date(2026, 1, 20), dt.date(2026, 3, 3), dt.date(2027, 1, 1)):
        known = Mart(raw.where_loaded(F.col("dt") <= F.lit(upto))).profile.where("biz_date is not null")
        want = {r["biz_date"]: tuple(r[t] for t in totals) for r in known.groupBy("biz_date").agg(*[F.round(F.sum(F.col(t).cast("decimal(30,6)")), 2).cast("double").alias(t) for t in totals]).collect()}
        latest = {}
        for r in sorted((r for r in rows if r["load_date"] <= upto), key=lambda r: r["load_date"]):
            assert r["days_late"] == (r["load_date"] - r["biz_date"]).days
            assert latest.get(r["biz_date"], (0.0,) * 5) != (new := tuple(r[t] for t in totals)), "a row without a change"
            latest[r["biz_date"]] = new
        assert {d: t for d, t in latest.items() if any(t)} == {d: t for d, t in want.items() if any(t)}


def test_channels_add_up_to_their_players(spark, odd, profile):
    names = {r["raw_channel"]: r["std_channel"] for r in read_table(spark, odd, "channel_map").collect()}
    players = core.fact_user(spark, odd).select("user_id", "channel_raw", F.to_date("register_time").alias("registered")).collect()
    channel = {r["user_id"]: names.get(r["channel_raw"], r["channel_raw"]) for r in players}
    first, last = dt.date(2026, 1, 10), dt.date(2026, 3, 20)
    want, paid = defaultdict(lambda: [0, 0, 0, 0.0, 0.0, 0.0, 0.0]), {}
    for r in players:
        if r["registered"] and first <= r["registered"] <= last:
            want[r["registered"], channel[r["user_id"]]][0] += 1
    for r in sorted(profile, key=lambda r: r["biz_date"]):
        new = r["recharge_cnt_success"] > 0 and r["user_id"] not in paid
        if r["recharge_cnt_success"] > 0:
            paid.setdefault(r["user_id"], r["biz_date"])
        if first <= r["biz_date"] <= last:
            row = want[r["biz_date"], channel.get(r["user_id"])]
            adds = (0, new, r["bet_cnt"] > 0 or r["recharge_cnt_success"] > 0, r["recharge_amt_success"], r["withdraw_amt_success"], -r["profit"], r["bonus_amt"])
            row[:] = [a + b for a, b in zip(row, adds)]
    found = {(r[0], r[1]): list(r[2:]) for r in reports.channel_daily_report(spark, odd, first, last).collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(v) for k, v in want.items())


def test_lost_thresholds_and_bonus_peers(spark, odd, profile):
    active, paying = defaultdict(set), defaultdict(set)
    for r in profile:
        if r["bet_cnt"] > 0 or r["recharge_cnt_success"] > 0:
            active[r["user_id"]].add(r["biz_date"])
        if r["recharge_cnt_success"] > 0:
            paying[r["user_id"]].add(r["biz_date"])
    soon = lambda days, day, n: any(day + k * DAY in days for k in range(1, n + 1))

    dates = date_range(dt.date(2026, 3, 1), dt.date(2026, 3, 6))
    history = ops.range_history(spark, odd, dates, None).select("as_of_date", "user_id", "b_gap", "r_gap", "state_4").collect()
    s = core.load_settings(spark, odd)
    cases = [(r["b_gap"], r["r_gap"], not soon(active[r["user_id"]], r["as_of_date"], 14)) for r in history if r["b_gap"] is not None and r["r_gap"] is not None]
    found = {(r["lost_b"], r["lost_r"]): r for r in reports.lost_threshold_tradeoff(spark, odd, dates).collect()}
    assert len(found) == 3600
    for b, r in [(1, 1), (2, 30), (14, 25), (5, 10), (60, 60), (33, 1)]:
        flagged = [silent for x, y, silent in cases if x >= b and y >= r and not (x < s.stable_b and y < s.stable_r)]
        assert (found[b, r]["flagged"], found[b, r]["silent"]) == (len(flagged), sum(flagged))
        assert found[b, r]["recall"] == (sum(flagged) / sum(c[2] for c in cases) if any(c[2] for c in cases) else None)
        assert found[b, r]["precision"] == (sum(flagged) / len(flagged) if flagged else None)
    assert found[int(s.lost_b), int(s.lost_r)]["flagged"] == sum(r["state_4"] == "lost" for r in history)

    claims = defaultdict(list)
    for r in core.fact_bonus(spark, odd).collect():
        claims[r["user_id"], r["biz_date"]].append((r["bonus_type"], r["bonus_amt_raw"] or 0))
    peers, want = defaultdict(list), defaultdict(list)
    for r in history:
        if not claims.get((r["user_id"], r["as_of_date"] + DAY)):
            peers[r["as_of_date"], r["state_4"]].append(soon(paying[r["user_id"]], r["as_of_date"] + DAY, 7))
    for r in history:
        others = peers.get((r["as_of_date"], r["state_4"]))
        got = claims.get((r["user_id"], r["as_of_date"] + DAY), [])
        for kind in {k for k, _ in got} if others else ():
            want[kind].append((sum(a for k, a in got if k == kind), soon(paying[r["user_id"]], r["as_of_date"] + DAY, 7), sum(others) / len(others)))
    report = {r[0]: tuple(r[1:]) for r in reports.bonus_payback(spark, odd, dates[0] + DAY, dates[-1] + DAY).collect()}
    assert report.keys() == want.keys() and want
    for kind, rows in want.items():
        assert report[kind] == pytest.approx((len(rows), sum(r[0] for r in rows), sum(r[1] for r in rows) / len(rows), sum(r[2] for r in rows) / len(rows)))


def test_outreach_takes_one_player_per_valid_phone(spark):
    labels = ("lifecycle_tag", "reason_code", "profit_reason_tag", "pay_friction_tag")
    rows = [("a", "5550000001", "lost", 5.0), ("b", "'5550000001", "slowing", 9.0), ("c", "555****1", "lost", 1.0), ("d", "--", "high_risk", None), ("e", "5550000005", "healthy", 1.0),
            ("f", "5550000006", "lost", None), ("g", "5550000006", "lost", None)]
    overview = spark.createDataFrame(rows, "user_id string, phone string, state_4 string, total_recharge_amount double").select("*", *[F.lit("x").alias(c) for c in labels])
    contacts = spark.createDataFrame([("c", "5550000003.0", "Cy"), ("a", "555**", "Ann"), ("d", "-", None)], "user_id string, mobile_number string, nick_name string")
    found = sorted((r["phone"], r["user_id"], r["nick_name"]) for r in ct.outreach_list(overview, contacts).collect())
    assert found == [("5550000001", "b", None), ("5550000003", "c", "Cy"), ("5550000006", "f", None)]


def test_only_the_players_of_the_range_are_loaded_and_once(spark, sf001, scratch):
    landing, raw = os.path.join(scratch, "landing"), os.path.join(scratch, "raw")
    line = lambda user, time: ",".join([user, *[""] * 7, time, *[""] * (USER.width - 9)])
    body = "\n".join([",".join(USER.headers), line("made-up-1", "2026-02-03 04:05:06"), line("made-up-2", "2026-02-05 00:00:00"), line("made-up-3", "soon"),
                      line("made-up-1", "2026/2/3 4:05:06")]).encode()
    write(landing, "/anywhere/a.csv", body)
    write(landing, "/dt=2026-01-01/copy.csv", body)
    load = lambda start, end: [(r["dt"], r["row_no"], r["cells"][0]) for r in pi.load_player_range(spark, landing, sf001, dt.date(2026, 2, start), dt.date(2026, 2, end), raw).orderBy("row_no").collect()]
    assert load(1, 4) == [(dt.date(2026, 2, 4), 1, "made-up-1"), (dt.date(2026, 2, 4), 4, "made-up-1")]
    assert load(1, 4) == [] and load(5, 5) == [(dt.date(2026, 2, 5), 2, "made-up-2")] and load(6, 9) == [] and load(6, 9) == []


def test_realtime_runs_publish_on_even_hours_and_go_on_after_a_stop(spark, odd, scratch):
    run = lambda last, work, **more: [tuple(r) for r in realtime.realtime_releases(
        spark, odd, dt.datetime(2026, 3, 31, 0, 30), dt.datetime(2026, 3, 31, *last), work_dir=os.path.join(scratch, work), **more).orderBy("run_time").collect()]
    stopped = run((1, 0), "one")
    rows = run((2, 0), "one")
    assert [r[1] for r in rows] == [True, False, False, True] and rows[:2] == stopped
    assert rows[0][2:] == rows[1][2:] == rows[2][2:]
    raw = RawExports.load(spark, odd)
    for row in (rows[0], rows[3]):
        seen = raw.where_loaded(F.col("ingested_at") <= F.lit(row[0]))
        seen = RawExports(seen.users, seen.deposits, seen.withdrawals, seen.bets, seen.bonuses, raw.ledger.where(F.col("inserted_at") <= F.lit(row[0])))
        overview = ops.AsOfModel.of(Mart(seen), core.load_settings(spark, odd), row[0].date()).overview
        want = overview.agg(F.max("as_of_date"), F.count("*"), F.coalesce(F.sum("total_recharge_amount"), F.lit(0.0)), F.coalesce(F.sum("bonus_amt"), F.lit(0.0))).first()
        assert row[2:4] == tuple(want)[:2] and row[4:] == pytest.approx(tuple(want)[2:])
    assert len(os.listdir(os.path.join(scratch, "one", "releases", "releases"))) == 2
