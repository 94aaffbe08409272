"""Large tables go through few shuffles, and nothing sorts them before."""

from __future__ import annotations

import re

import pytest

from playerlens.operators import facts as fx
from playerlens.operators import staging as st
from playerlens.plans import core, ops, reports
from playerlens.sources.specs import BET
from tests.builders import raw


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [core.fact_bet, core.fact_recharge, core.fact_withdraw, ops.stake_quantiles_approx])
def test_versions_are_not_sorted_before_they_are_dealt_out(spark, sf001, report):
    plan = plan_of(report(spark, sf001))
    before_shuffle = plan.rsplit("Exchange hashpartitioning", 1)[1]
    assert "Sort" in plan and "Sort" not in before_shuffle


def test_revisions_deal_out_each_record_once(spark, sf001):
    plan = plan_of(reports.daily_total_revisions(spark, sf001))
    assert plan.count("Exchange hashpartitioning(key_bet_id") + plan.count("Exchange hashpartitioning(key_user_id") == 1


def test_file_hashes_travel_as_bytes_and_come_back_as_they_were(spark):
    hashes = ["8f337e59", "8F337E59", "abc", "", "ab\n", "h1", "00"]  # made up for the test
    bets = raw(spark, BET, [{"user_id": str(k), "bet_id": "1", "bet_date": "2026/3/1", "file_hash": h} for k, h in enumerate(hashes)])
    facts = fx.fact_bet(st.stage_bet(bets))
    assert "unhex" in plan_of(facts).rsplit("Exchange hashpartitioning", 1)[1]
    assert [r["file_hash"] for r in sorted(facts.collect(), key=lambda r: int(r["user_id"]))] == hashes


def test_larger_tables_are_dealt_out_to_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(fx, "TASK_BYTES", 1000, raising=False)
    tasks = re.findall(r"Exchange hashpartitioning\(user_id.* (\d+)\)", plan_of(ops.stake_quantiles_approx(spark, sf001)))
    assert max(map(int, tasks)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
