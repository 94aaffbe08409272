"""Options of the runnable jobs: date ranges, run modes, stored counts, published backtests, partial rewrites."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from playerlens.operators import referrals as rf
from playerlens.plans import core, daily, ops
from playerlens.plans import ingest as pi
from playerlens.plans.model import Mart
from playerlens.sources.specs import USER
from tests.builders import exports
from tests.compare import rows_of
from tests.test_loading import export, folders


def test_loading_a_date_range_and_one_source(spark, folders):
    landing, tables, raw = folders
    for day in (4, 5, 6):
        export(landing, "a.csv", [f"{day},Ann"], f"2026-03-0{day}")
    assert pi.ingest_new_files(spark, landing, tables, raw, sources=("bet",)).count() == 0
    one = pi.ingest_new_files(spark, landing, tables, raw, start=dt.date(2026, 3, 5), end=dt.date(2026, 3, 5))
    assert [r["dt"] for r in one.collect()] == [dt.date(2026, 3, 5)]
    rest = pi.ingest_new_files(spark, landing, tables, raw, end=dt.date(2026, 3, 6), variant="user_reg_backfill")
    assert {(r["dt"].day, r["task_variant"]) for r in rest.collect()} == {(4, "user_reg_backfill"), (6, "user_reg_backfill")}


def test_registration_backfill_loads_arrived_players_once(spark, sf001, scratch):
    landing, raw = os.path.join(scratch, "landing"), os.path.join(scratch, "raw")
    cells = [""] * len(USER.columns)
    cells[USER.columns.index("user_id")], cells[USER.columns.index("register_time")] = "made-up-1", "2026-02-03 04:05:06"
    export(landing, "range.csv", [",".join(cells)])
    span = (dt.date(2026, 2, 3), dt.date(2026, 2, 3))
    before = daily.user_full_backfill(spark, sf001, *span).count()
    for _ in range(2):
        after = daily.user_full_backfill(spark, sf001, *span, landing_dir=landing, raw_dir=raw)
        assert after.count() == before + 1 and after.where("user_id = 'made-up-1'").count() == 1


def test_export_windows_of_special_runs():
    day = dt.date(2026, 3, 31)
    full = {w[0] for w in daily.extract_windows(day, weekly_extra=True)} - {w[0] for w in daily.extract_windows(day)}
    assert full == {"user_full_weekly", "recharge_full_weekly", "withdraw_full_weekly"}
    assert daily.extract_windows(day, registered=(dt.date(2026, 1, 2), dt.date(2026, 1, 5))) == [
        ("user_reg_backfill", "user", "register_time", dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 5, 23, 59, 59))]


def test_replayed_day_without_publishing(spark, sf001, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    export(landing, "a.csv", ["made-up-1,Ann"], "2026-04-01")
    got = daily.daily_batch_run(spark, landing, sf001, "2026-04-01", work_dir=work, mode="replay", publish=False)
    known = core.fact_user(spark, sf001).count()
    assert got.count() == known + 1
    assert not {"releases", "contacts", "overview_history"} & set(os.listdir(work))
    with pytest.raises(ValueError):
        daily.daily_batch_run(spark, landing, sf001, mode="hourly")


def test_backtest_can_be_published(spark, sf001, scratch):
    plain = ops.backtest_as_of(spark, sf001, "2026-03-15")
    published = ops.backtest_as_of(spark, sf001, "2026-03-15", os.path.join(scratch, "releases"))
    assert rows_of(published.select(*plain.columns).collect()) == rows_of(plain.collect())


def test_long_referral_chain(spark):
    length = 3000
    chain = spark.range(length).selectExpr("cast(id as string) user_id", "case when id > 0 then cast(id - 1 as string) end parent_user_id")
    wrong = rf.referral_depth(chain).where(f"depth != cast(user_id as int) or root_user_id != '0' or downline != {length - 1} - cast(user_id as int)")
    assert wrong.count() == 0


def test_export_windows_choose_records_by_their_own_bounds(spark):
    day = dt.date(2026, 3, 31)
    bet = lambda date, number: {"bet_date": date, "bet_id": number, "user_id": "7"}
    mart = Mart(exports(spark, users=[{"user_id": "7", "register_time": "2026-03-31 23:59:59", "last_login_time": "2026-03-31 08:00:00"},
                                      {"user_id": "8", "register_time": "2026-03-30 08:00:00"}],
                        bets=[bet("2026/3/31", "a"), bet("2026/3/30", "b"), bet("2026/3/31", "a"), bet(None, "c")]))
    records = daily.covered_records(mart, daily.extract_windows(day, weekly_extra=True))
    assert sorted((r["task_variant"], r["record_key"]) for r in records.collect()) == [
        ("bet_daily", "7|2026-03-31|a"), ("user_full_weekly", "7"), ("user_full_weekly", "8"), ("user_login_daily", "7"), ("user_reg_daily", "7")]
    bets = daily.covered_records(mart, [w for w in daily.extract_windows(day) if w[1] == "bet"])
    plan = bets._jdf.queryExecution().optimizedPlan().toString()
    assert "2026-03-31" in plan[plan.rindex("Window"):], "other dates' bets go before versions are compared"
