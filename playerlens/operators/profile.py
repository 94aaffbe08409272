"""Per-player daily activity: the four daily rollups and the combined profile.

The combined profile is written as one ``unionByName`` of zero-padded
per-fact contributions and a single ``groupBy(user_id, biz_date)``, instead of
four aggregates joined on a key spine: one shuffle, pre-aggregated map-side,
so a hot player's bets collapse to one row per day and map task before the
exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.clean import from_micros, to_micros
from playerlens.sources.specs import (
    RECHARGE_PENDING,
    RECHARGE_SUCCESS,
    WITHDRAW_FAILED,
    WITHDRAW_PAID,
    WITHDRAW_REJECTED,
)

KEY = ["user_id", "biz_date"]

# The fifteen measures of the daily profile, in output order, with kind.
MEASURES: tuple[tuple[str, str], ...] = (
    ("recharge_amt_success", "money"),
    ("recharge_cnt_success", "count"),
    ("recharge_cnt_total", "count"),
    ("recharge_cnt_fail", "count"),
    ("withdraw_amt_success", "money"),
    ("withdraw_cnt_total", "count"),
    ("withdraw_cnt_success", "count"),
    ("withdraw_cnt_fail", "count"),
    ("withdraw_cnt_reject", "count"),
    ("bet_cnt", "count"),
    ("bet_amt", "money"),
    ("payout", "money"),
    ("profit", "money"),
    ("bonus_cnt", "count"),
    ("bonus_amt", "money"),
)
MEASURE_NAMES = tuple(m for m, _ in MEASURES)
MONEY_MEASURES = tuple(m for m, k in MEASURES if k == "money")


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def _money(amount: Column, cond: Column | None = None) -> Column:
    x = F.coalesce(amount, F.lit(0.0))
    if cond is not None:
        x = F.when(cond, x).otherwise(F.lit(0.0))
    return to_micros(x)


def recharge_contrib(fact_recharge: DataFrame) -> DataFrame:
    """Per deposit order: its contribution to the deposit measures."""
    ok = F.col("status_raw") == RECHARGE_SUCCESS
    return fact_recharge.select(
        *KEY,
        _money(F.col("pay_amt_raw"), ok).alias("recharge_amt_success"),
        _flag(ok).alias("recharge_cnt_success"),
        F.lit(1).cast("bigint").alias("recharge_cnt_total"),
        _flag(F.col("status_raw") == RECHARGE_PENDING).alias("recharge_cnt_fail"),
    )


def withdraw_contrib(fact_withdraw: DataFrame) -> DataFrame:
    """Per withdrawal: its contribution to the withdrawal measures (requested amount)."""
    paid = F.col("status_raw") == WITHDRAW_PAID
    return fact_withdraw.select(
        *KEY,
        _money(F.col("withdraw_amt_raw"), paid).alias("withdraw_amt_success"),
        F.lit(1).cast("bigint").alias("withdraw_cnt_total"),
        _flag(paid).alias("withdraw_cnt_success"),
        _flag(F.col("status_raw") == WITHDRAW_FAILED).alias("withdraw_cnt_fail"),
        _flag(F.col("status_raw") == WITHDRAW_REJECTED).alias("withdraw_cnt_reject"),
    )


def bet_contrib(fact_bet: DataFrame) -> DataFrame:
    """Per bet: count, stake, payout and the player's profit as exported."""
    return fact_bet.select(
        *KEY,
        F.lit(1).cast("bigint").alias("bet_cnt"),
        _money(F.col("bet_amt_raw")).alias("bet_amt"),
        _money(F.col("payout_amt_raw")).alias("payout"),
        _money(F.col("profit_amt_raw")).alias("profit"),
    )


def bonus_contrib(fact_bonus: DataFrame) -> DataFrame:
    """Per counted claim: one bonus and its amount."""
    return fact_bonus.select(
        *KEY,
        F.lit(1).cast("bigint").alias("bonus_cnt"),
        _money(F.col("bonus_amt_raw")).alias("bonus_amt"),
    )


def _rollup(contrib: DataFrame) -> DataFrame:
    names = [c for c in contrib.columns if c not in KEY]
    aggs = []
    for n in names:
        s = F.sum(n)
        aggs.append((from_micros(s) if n in MONEY_MEASURES else s).alias(n))
    return contrib.groupBy(*KEY).agg(*aggs)


def recharge_daily(fact_recharge: DataFrame) -> DataFrame:
    """Per player and creation day: paid amount, paid, all and pending orders."""
    return _rollup(recharge_contrib(fact_recharge))


def withdraw_daily(fact_withdraw: DataFrame) -> DataFrame:
    """Per player and finish day: paid amount and counts by outcome."""
    return _rollup(withdraw_contrib(fact_withdraw))


def bet_daily(fact_bet: DataFrame) -> DataFrame:
    """Per player and bet day: bet count, stake, payout and profit."""
    return _rollup(bet_contrib(fact_bet))


def bonus_daily(fact_bonus: DataFrame) -> DataFrame:
    """Per player and claim day: counted bonuses and their amount."""
    return _rollup(bonus_contrib(fact_bonus))


def activity_spine(
    fact_recharge: DataFrame, fact_withdraw: DataFrame, fact_bet: DataFrame, fact_bonus: DataFrame
) -> DataFrame:
    """Distinct (player, day) pairs with any activity; a NULL day is a value."""
    parts = [f.select(*KEY) for f in (fact_recharge, fact_withdraw, fact_bet, fact_bonus)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def user_profile_daily(
    fact_recharge: DataFrame, fact_withdraw: DataFrame, fact_bet: DataFrame, fact_bonus: DataFrame
) -> DataFrame:
    """One row per activity pair with the fifteen measures, 0 where a source is absent.

    A pair whose ``biz_date`` is NULL exists but has every measure 0, because
    undated activity joins no day.
    """
    parts = [
        recharge_contrib(fact_recharge),
        withdraw_contrib(fact_withdraw),
        bet_contrib(fact_bet),
        bonus_contrib(fact_bonus),
    ]
    padded = []
    for p in parts:
        cols = [F.col(c) for c in KEY]
        for name, kind in MEASURES:
            if name in p.columns:
                cols.append(F.col(name))
            else:
                zero = F.lit(0).cast("bigint")
                cols.append(zero.alias(name))
        padded.append(p.select(*cols))
    union = padded[0]
    for p in padded[1:]:
        union = union.unionByName(p)
    dated = F.col("biz_date").isNotNull()
    aggs = []
    for name, kind in MEASURES:
        total = F.sum(name)
        if kind == "money":
            aggs.append(F.when(dated, from_micros(total)).otherwise(F.lit(0.0)).alias(name))
        else:
            aggs.append(F.when(dated, total).otherwise(F.lit(0).cast("bigint")).alias(name))
    return union.groupBy(*KEY).agg(*aggs)
