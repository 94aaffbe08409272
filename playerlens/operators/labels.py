"""Lifecycle labels: ordered first-match rules over the label inputs.

Every rule is a ``when`` chain; a comparison with NULL is not a match, which
is how ``when`` treats a NULL condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.operators.features import FEATURE_NAMES, Settings

# The seven engagement states.
STATES = ("inactive", "deposit_only", "play_only", "healthy", "lost", "high_risk", "slowing")
# Display names of the label codes, as shown to operations staff.
DISPLAY_NAMES = {
    "inactive": "未激活", "deposit_only": "只充不玩", "play_only": "只玩不充", "healthy": "健康稳定",
    "lost": "已流失", "high_risk": "高危流失", "slowing": "变慢预警",
    "new_unpaid": "新注册未充值", "never_paid": "注册未首充", "one_time": "首充未复充",
    "high_value": "高价值用户", "active": "活跃用户", "silent": "沉默用户", "churned": "流失用户",
    "plays_not_paying": "还玩但不充", "pays_not_playing": "还充但不玩",
    "both_decay": "双衰减", "bet_decay": "投注衰减", "recharge_decay": "充值衰减", "stable": "稳定",
    "cash_out": "资金回收型", "normal_cycle": "正常循环",
    "acute": "支付摩擦-急", "persistent": "支付摩擦-持续", "normal": "支付正常",
    "loss_driven": "亏损型衰减", "profit_exit": "盈利型退出/回收", "volatile": "高波动型",
    "balanced": "均衡型自然衰减",
}


def _b() -> Column:
    return F.col("b_gap")


def _r() -> Column:
    return F.col("r_gap")


def state_4(s: Settings) -> Column:
    """Engagement state from days since the last bet (b) and last paid deposit (r)."""
    b, r = _b(), _r()
    return (
        F.when(F.col("last_bet_day").isNull() & F.col("last_recharge_day").isNull(), "inactive")
        .when(F.col("last_bet_day").isNull(), "deposit_only")
        .when(F.col("last_recharge_day").isNull(), "play_only")
        .when((b < s.stable_b) & (r < s.stable_r), "healthy")
        .when((b >= s.lost_b) & (r >= s.lost_r), "lost")
        .when((b >= s.stable_b) & (r >= s.stable_r), "high_risk")
        .otherwise("slowing")
    )


def lifecycle_tag() -> Column:
    """Lifecycle stage from lifetime paid deposits (n), gaps and average daily deposit."""
    b, r = _b(), _r()
    n = F.col("total_recharge_count")
    reg = F.col("reg_gap")
    return (
        F.when((n == 0) & (reg < 3), "new_unpaid")
        .when(n == 0, "never_paid")
        .when((n == 1) & (r >= 7), "one_time")
        .when(F.col("avg_recharge_per_day") >= 400, "high_value")
        .when((r <= 7) | (b <= 7), "active")
        .when((r < 15) | (b < 15), "silent")
        .otherwise("churned")
    )


def sub_state(s: Settings) -> Column:
    """Which of playing and paying stopped, for players who have done both."""
    b, r = _b(), _r()
    return (
        F.when(F.col("last_bet_day").isNull() | F.col("last_recharge_day").isNull(), F.lit(None))
        .when((b < s.stable_b) & (r >= s.stable_r), "plays_not_paying")
        .when((b >= s.stable_b) & (r < s.stable_r), "pays_not_playing")
        .otherwise(F.lit(None))
        .cast("string")
    )


def reason_code(s: Settings) -> Column:
    """Which activity decays: a ratio strictly below its threshold."""
    bet = F.col("bet_drop") < s.bet_drop_th
    rech = F.col("rech_drop") < s.rech_drop_th
    return (
        F.when(bet & rech, "both_decay")
        .when(bet, "bet_decay")
        .when(rech, "recharge_decay")
        .otherwise("stable")
    )


def funding_type(s: Settings) -> Column:
    """``cash_out`` for players withdrawing at least the threshold share of deposits."""
    return F.when(F.col("wd_rate_long") >= s.wd_long_th, "cash_out").otherwise("normal_cycle")


def pay_friction_tag(s: Settings) -> Column:
    """Acute or persistent payment failures."""
    return (
        F.when(F.col("pay_fail_rate_short") >= s.pay_fail_th, "acute")
        .when(F.col("pay_fail_rate_long") >= s.pay_fail_th, "persistent")
        .otherwise("normal")
    )


def profit_reason_tag() -> Column:
    """Explain behaviour by recent wins and losses; reads state_4, reason_code, funding_type."""
    ps = F.col("p_short")
    pl = F.col("p_long")
    return (
        F.when(ps.isNull(), F.lit(None))
        .when((ps < 0) & ((F.col("reason_code") != "stable") | F.col("state_4").isin("slowing", "high_risk")),
              "loss_driven")
        .when((ps > 0) & (F.col("funding_type") == "cash_out"), "profit_exit")
        .when(pl.isNotNull() & ((ps < 0) != (pl < 0)), "volatile")
        .otherwise("balanced")
        .cast("string")
    )


def with_labels(inputs: DataFrame, s: Settings) -> DataFrame:
    """Add the seven labels to a frame carrying the label inputs."""
    first = inputs.select(
        "*",
        state_4(s).alias("state_4"),
        lifecycle_tag().alias("lifecycle_tag"),
        sub_state(s).alias("sub_state"),
        reason_code(s).alias("reason_code"),
        funding_type(s).alias("funding_type"),
        pay_friction_tag(s).alias("pay_friction_tag"),
    )
    return first.withColumn("profit_reason_tag", profit_reason_tag())


ENGINE_COLUMNS = (
    "user_id", "as_of_date", "last_bet_day", "last_recharge_day", "last_withdraw_day", "b_gap",
    "r_gap", "state_4", "lifecycle_tag", "sub_state", "bet_drop", "rech_drop", "reason_code",
    "wd_rate_short", "wd_rate_long", "funding_type", "bonus_rate_rech", "bonus_rate_bet",
    "p_short", "p_long", "pay_fail_rate_short", "pay_fail_rate_long", "pay_friction_tag",
    "profit_reason_tag",
)


def user_state_engine(labelled: DataFrame) -> DataFrame:
    """All seven labels with recency and the ten features, one row per known player."""
    return labelled.select(*ENGINE_COLUMNS)


__all__ = [
    "STATES", "DISPLAY_NAMES", "ENGINE_COLUMNS", "FEATURE_NAMES", "with_labels", "user_state_engine",
    "state_4", "lifecycle_tag", "sub_state", "reason_code", "funding_type", "pay_friction_tag",
    "profit_reason_tag",
]
