"""Parsing rules, dedup winners, profile traps and label boundaries on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playerlens.functions import clean as C
from playerlens.operators import features as ft
from playerlens.operators import labels as lb
from playerlens.plans.model import AsOfModel, Mart
from tests.builders import exports

D = dt.date(2026, 3, 31)


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("text,want", [("'007", "007"), (" 1 ", " 1 "), ("''5'", "5"), ("'", "")])
def test_clean_id(spark, text, want):
    assert one(spark, C.clean_id, text) == want


@pytest.mark.parametrize("text,want", [
    ("'1,234.50", 1234.5), (None, 0.0), ("n/a", None), ("1d", None), ("1_000", None), ("¥12", None),
    ("-3.25", -3.25), ("'12'", 12.0), (" 12", None),
])
def test_parse_amount(spark, text, want):
    assert one(spark, C.parse_amount, text) == want


@pytest.mark.parametrize("text,want", [("2.0", 2), ("1.5", 2), ("2.5", 2), ("VIP3", None), (" 3 ", 3), (None, None)])
def test_parse_int(spark, text, want):
    assert one(spark, C.parse_int, text) == want


@pytest.mark.parametrize("text,want", [
    ("2026/3/4 1:02:03", dt.datetime(2026, 3, 4, 1, 2, 3)),
    (" 2026-03-04 01:02:03 ", dt.datetime(2026, 3, 4, 1, 2, 3)),
    ("2026-03-04", None), ("2026-02-30 00:00:00", None), ("26-03-04 01:02:03", None),
    ("2026/03-04 01:02:03", None),
])
def test_parse_timestamp(spark, text, want):
    assert one(spark, C.parse_timestamp, text) == want


@pytest.mark.parametrize("text,want", [("2026/3/4", dt.date(2026, 3, 4)), ("2026-03-04", dt.date(2026, 3, 4)),
                                       ("2026/2/30", None), ("x", None)])
def test_parse_date(spark, text, want):
    assert one(spark, C.parse_date, text) == want


def test_order_id_and_text(spark):
    assert one(spark, C.clean_order_id, "'\" P01\"'") == "P01"
    assert one(spark, C.clean_order_id, None) == ""
    assert one(spark, C.unescape_text, '"a ""b"" c"') == 'a "b" c'


def model(spark, **kw) -> AsOfModel:
    return AsOfModel.of(Mart(exports(spark, **kw)), ft.Settings.from_frame(
        ft.resolve_thresholds(spark.createDataFrame([], "key string, value double"))), D)


def test_pending_then_paid_order_counts_once(spark):
    deps = [
        {"user_id": "1", "order_id": "P1", "created_time": "2026-03-30 10:00:00", "status_raw": "支付中",
         "pay_amt_raw": "100", "dt": dt.date(2026, 3, 30)},
        {"user_id": "'1", "order_id": "'P1", "created_time": "2026-03-30 10:00:00", "status_raw": "充值成功",
         "pay_time": "2026-03-30 10:05:00", "pay_amt_raw": "100", "dt": dt.date(2026, 3, 31)},
    ]
    m = Mart(exports(spark, deposits=deps))
    facts = m.fact_recharge.collect()
    assert len(facts) == 1 and facts[0]["status_raw"] == "充值成功"
    prof = m.profile.collect()
    assert [(r["recharge_cnt_success"], r["recharge_cnt_total"], r["recharge_amt_success"]) for r in prof] == [(1, 1, 100.0)]


def test_failed_counts_only_in_total(spark):
    deps = [{"user_id": "1", "order_id": f"P{i}", "created_time": "2026-03-30 10:00:00", "status_raw": s}
            for i, s in enumerate(["充值成功", "支付中", "充值失败"])]
    row = Mart(exports(spark, deposits=deps)).profile.first()
    assert (row["recharge_cnt_total"], row["recharge_cnt_success"], row["recharge_cnt_fail"]) == (3, 1, 1)


def test_login_from_another_version(spark):
    users = [
        {"user_id": "9", "user_name": "A", "register_time": "2026-03-01 00:00:00",
         "last_login_time": "2026-03-01 09:00:00", "dt": dt.date(2026, 3, 2)},
        {"user_id": "9", "user_name": "B", "register_time": "2026-03-02 00:00:00", "dt": dt.date(2026, 3, 3)},
    ]
    row = Mart(exports(spark, users=users)).fact_user.first()
    assert row["user_name"] == "B" and row["last_login_time"] == dt.datetime(2026, 3, 1, 9)


def test_unfinished_withdrawal_gives_zero_row_and_balanced(spark):
    users = [{"user_id": "5", "register_time": "2026-01-01 00:00:00"}]
    wds = [{"withdraw_id": "W1", "user_id": "5", "withdraw_amt_raw": "50", "status_raw": "待审核",
            "apply_time": "2026-03-30 10:00:00"}]
    m = model(spark, users=users, withdrawals=wds)
    prof = m.profile.collect()
    assert len(prof) == 1 and prof[0]["biz_date"] is None and prof[0]["withdraw_cnt_total"] == 0
    over = m.overview.first()
    assert over["p_short"] == 0.0 and over["profit_reason_tag"] == "balanced" and over["bet_cnt"] is None


def test_window_bounds(spark):
    users = [{"user_id": "5", "register_time": "2026-01-01 00:00:00"}]
    bets = [{"user_id": "5", "bet_id": f"B{n}", "bet_date": (D - dt.timedelta(days=n)).isoformat(), "bet_amt_raw": "1"}
            for n in (-1, 0, 4, 5)]
    s = ft.Settings.defaults()
    s = ft.Settings(**{**s.__dict__, "bet_s": 5})
    summary = AsOfModel(Mart(exports(spark, users=users, bets=bets)).fact_user,
                        Mart(exports(spark, users=users, bets=bets)).profile, s, D).summary.first()
    assert summary["bet_cnt_s"] == 2


def test_bonus_file_choice_prefers_daily(spark):
    from playerlens.operators.staging import authoritative_bonus_file
    from tests.builders import ledger

    rows = [
        {"dt": D, "source": "bonus", "task_variant": "bonus_realtime", "hash": "new", "rows": 9,
         "created_at": dt.datetime(2026, 3, 31, 23), "inserted_at": dt.datetime(2026, 3, 31, 23)},
        {"dt": D, "source": "bonus", "task_variant": "bonus_daily", "hash": "old", "rows": 1,
         "created_at": dt.datetime(2026, 3, 31, 1), "inserted_at": dt.datetime(2026, 3, 31, 1)},
    ]
    assert authoritative_bonus_file(ledger(spark, rows)).first()["file_hash"] == "old"


def labels_for(spark, rows):
    schema = ("b_gap bigint, r_gap bigint, reg_gap bigint, total_recharge_count bigint, avg_recharge_per_day double, "
              "bet_drop double, rech_drop double, wd_rate_long double, pay_fail_rate_short double, "
              "pay_fail_rate_long double, p_short double, p_long double")
    df = spark.createDataFrame(rows, schema)
    df = df.withColumn("last_bet_day", F.when(F.col("b_gap").isNotNull(), F.lit(D))).withColumn(
        "last_recharge_day", F.when(F.col("r_gap").isNotNull(), F.lit(D)))
    s = ft.Settings.from_frame(ft.resolve_thresholds(spark.createDataFrame(
        [("stable_b_gap_threshold", 2.0), ("stable_r_gap_threshold", 5.0), ("lost_b_gap_threshold", 14.0),
         ("lost_r_gap_threshold", 25.0), ("bet_drop_threshold", 0.55), ("rech_drop_threshold", 0.5),
         ("wd_rate_long_threshold", 0.75), ("pay_friction_fail_rate_threshold", 0.6)], "key string, value double")))
    return [r.asDict() for r in lb.with_labels(df, s).collect()]


def base(b, r, **kw):
    row = dict(b_gap=b, r_gap=r, reg_gap=100, total_recharge_count=2, avg_recharge_per_day=1.0, bet_drop=None,
               rech_drop=None, wd_rate_long=None, pay_fail_rate_short=None, pay_fail_rate_long=None,
               p_short=None, p_long=None)
    row.update(kw)
    return tuple(row[k] for k in ("b_gap", "r_gap", "reg_gap", "total_recharge_count", "avg_recharge_per_day",
                                  "bet_drop", "rech_drop", "wd_rate_long", "pay_fail_rate_short",
                                  "pay_fail_rate_long", "p_short", "p_long"))


def test_state_and_sub_state_boundaries(spark):
    cases = [((1, 4), "healthy", None), ((2, 4), "slowing", "pays_not_playing"), ((1, 5), "slowing", "plays_not_paying"),
             ((2, 5), "high_risk", None), ((14, 24), "high_risk", None), ((13, 25), "high_risk", None),
             ((14, 25), "lost", None), ((None, None), "inactive", None), ((None, 3), "deposit_only", None),
             ((3, None), "play_only", None)]
    got = labels_for(spark, [base(*c[0]) for c in cases])
    assert [(g["state_4"], g["sub_state"]) for g in got] == [(c[1], c[2]) for c in cases]


def test_lifecycle_boundaries(spark):
    rows = [base(5, None, total_recharge_count=0, reg_gap=2), base(5, None, total_recharge_count=0, reg_gap=-1),
            base(5, None, total_recharge_count=0, reg_gap=3), base(5, None, total_recharge_count=0, reg_gap=None),
            base(30, 7, total_recharge_count=1, avg_recharge_per_day=9999.0),
            base(30, 30, total_recharge_count=2, avg_recharge_per_day=400.0),
            base(None, 7), base(None, 8), base(14, 15), base(15, 15)]
    want = ["new_unpaid", "new_unpaid", "never_paid", "never_paid", "one_time", "high_value", "active", "silent",
            "silent", "churned"]
    assert [g["lifecycle_tag"] for g in labels_for(spark, rows)] == want


def test_decay_funding_friction_profit(spark):
    rows = [base(1, 1, bet_drop=0.55, rech_drop=0.49), base(1, 1, bet_drop=0.5, rech_drop=0.49),
            base(1, 1, wd_rate_long=0.75, p_short=5.0, pay_fail_rate_short=0.6),
            base(1, 1, pay_fail_rate_long=0.6, p_short=-1.0, p_long=2.0, bet_drop=0.4),
            base(1, 1, p_short=-1.0, p_long=2.0), base(1, 1, p_short=0.0, p_long=-2.0)]
    got = labels_for(spark, rows)
    assert [g["reason_code"] for g in got] == ["recharge_decay", "both_decay", "stable", "bet_decay", "stable", "stable"]
    assert [g["funding_type"] for g in got][2] == "cash_out"
    assert [g["pay_friction_tag"] for g in got][2:4] == ["acute", "persistent"]
    assert [g["profit_reason_tag"] for g in got] == [None, None, "profit_exit", "loss_driven", "volatile", "volatile"]


def test_default_as_of_is_yesterday_in_india(spark):
    assert C.default_as_of(dt.datetime(2026, 3, 31, 19, 0)) == dt.date(2026, 3, 31)
    assert C.default_as_of(dt.datetime(2026, 3, 31, 18, 0)) == dt.date(2026, 3, 30)
    got = spark.createDataFrame([(dt.datetime(2026, 3, 31, 19, 0),)], "t timestamp_ntz").select(
        C.as_of_from_utc("t").alias("d")).first()["d"]
    assert got == dt.date(2026, 3, 31)
