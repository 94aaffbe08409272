"""Reports without plain SQL: label accuracy, churn risk and linked accounts, against brute force and later outcomes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from playerlens.operators import accounts, audits, behaviour
from playerlens.plans import core, ops, reports
from tests.builders import ledger


def test_label_accuracy_matches_a_plain_count(spark, sf001):
    dates = [dt.date(2026, 3, 1), dt.date(2026, 3, 10)]
    profile = core.user_profile_daily(spark, sf001).where("biz_date is not null").select("user_id", "biz_date", "bet_cnt", "recharge_cnt_success").collect()
    want = Counter()
    for row in ops.range_history(spark, sf001, dates, None).select("user_id", "as_of_date", *behaviour.LABELS).collect():
        after = [p for p in profile if p["user_id"] == row["user_id"] and 1 <= (p["biz_date"] - row["as_of_date"]).days <= 14]
        bet, paid = any(p["bet_cnt"] > 0 for p in after), any(p["recharge_cnt_success"] > 0 for p in after)
        for label in behaviour.LABELS:
            key = (row["as_of_date"], label, row[label])
            want.update({(*key, "players"): 1, (*key, "bet"): bet, (*key, "paid"): paid, (*key, "silent"): not (bet or paid)})
    got = reports.label_accuracy(spark, sf001, dates).collect()
    assert got and len(got) == len({k[:3] for k in want})
    for r in got:
        key = (r["as_of_date"], r["label"], r["value"])
        assert [r["players"], r["bettors_after"], r["payers_after"], r["silent_after"]] == [want[(*key, x)] for x in ("players", "bet", "paid", "silent")]
        assert r["silent_share"] == r["silent_after"] / r["players"]


def test_churn_risk_foretells_silence(spark, sf01):
    day = dt.date(2026, 3, 17)
    scores = {r["user_id"]: r["churn_risk"] for r in reports.churn_risk(spark, sf01, day).collect()}
    later = {r["user_id"] for r in core.user_profile_daily(spark, sf01).where(
        F.col("biz_date").between(F.lit(day + dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=14)))
        & ((F.col("bet_cnt") > 0) | (F.col("recharge_cnt_success") > 0))).select("user_id").distinct().collect()}
    silent, others = [s for u, s in scores.items() if u not in later], [s for u, s in scores.items() if u in later]
    assert min(scores.values()) >= 0 and max(scores.values()) <= 1
    right = sum((s > o) + 0.5 * (s == o) for s in silent for o in others) / (len(silent) * len(others))
    print("order", right, "mean", sum(scores.values()) / len(scores), "share", len(silent) / len(scores), len(silent), len(others))
    assert right >= 0.85
    assert abs(sum(scores.values()) / len(scores) - len(silent) / len(scores)) <= 0.1


def test_churn_risk_without_history(spark):
    users = spark.createDataFrame([("1", dt.datetime(2026, 3, 16)), ("2", None), ("3", dt.datetime(2026, 3, 20))], "user_id string, register_time timestamp_ntz")
    profile = spark.createDataFrame([(u, dt.date(2026, 3, 17), 1, 0) for u in "123"], "user_id string, biz_date date, bet_cnt bigint, recharge_cnt_success bigint")
    rows = behaviour.churn_risk(users, profile, dt.date(2026, 3, 17)).collect()
    assert [r["user_id"] for r in rows] == ["1"] and 0 <= rows[0]["churn_risk"] <= 1
    assert behaviour.churn_risk(users.limit(0), profile, dt.date(2026, 3, 17)).count() == 0


def test_linked_accounts(spark):
    # Made-up players: 1-2 share a phone, 2-3 an address and date, 4 a masked phone, 5 an address on another date.
    day, other = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    users = spark.createDataFrame([
        ("1", "'555", None, day), ("2", "555", "ip", day), ("2", "--", "ip", day), ("3", None, "ip", day), ("4", "5**5", " ", day),
        ("5", "5**5", "ip", other), ("6", "", None, None), ("7", "", "ip", None)], "user_id string, phone string, register_ip string, biz_date date")
    bonuses = spark.createDataFrame([("1", 1.5), ("3", 2.0), ("4", None), ("9", 7.0)], "user_id string, bonus_amt_raw double")
    deposits = spark.createDataFrame([("2", "充值成功", 10.0), ("2", "支付中", 99.0), ("5", "充值成功", None)], "user_id string, status_raw string, pay_amt_raw double")
    got = {r["user_id"]: tuple(r)[1:] for r in accounts.multi_account_groups(users, bonuses, deposits).collect()}
    assert got == {**{u: ("1", 3, 3.5, 10.0) for u in "123"}, **{u: (u, 1, 0.0, 0.0) for u in "4567"}}


def test_linked_accounts_match_brute_force(spark, sf01):
    links = accounts.account_links(core.stage_user(spark, sf01)).collect()
    rows = reports.multi_account_groups(spark, sf01).collect()
    group = {r["user_id"]: r["user_id"] for r in rows}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    assert {r["user_id"]: r["group_id"] for r in rows} == group
    sizes = Counter(group.values())
    assert all(r["players"] == sizes[r["group_id"]] for r in rows)


def test_planned_exports_and_covering_loads(spark):
    day = lambda d, end=False: dt.datetime(2026, 3, d, 23, 59, 59) if end else dt.datetime(2026, 3, d)
    files = ledger(spark, [
        {"source": "bet", "task_variant": "bet_daily", "window_start": day(1), "window_end": day(1, True)},
        {"source": "bonus", "task_variant": "bonus_replay", "window_start": day(1), "window_end": day(3, True)},
        {"source": "user", "task_variant": "user_login_weekly", "window_start": day(1), "window_end": day(1, True)},
        {"source": "recharge", "task_variant": None, "window_start": day(1), "window_end": day(3, True)}])
    got = {r["task_variant"]: r["status"] for r in audits.missed_exports(files, dt.date(2026, 3, 1), dt.date(2026, 3, 1)).collect()}
    assert got == {"bet_daily": "loaded", "bonus_daily": "covered", "user_login_daily": "covered", "user_reg_daily": "missing",
                   "recharge_window_3d": "missing", "withdraw_window_3d": "missing",
                   "user_full_weekly": "missing", "recharge_full_weekly": "missing", "withdraw_full_weekly": "missing"}
