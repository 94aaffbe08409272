"""The 49-column per-player overview for BI, and the history snapshot of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.functions.clean import wall_clock

IDENTITY = (
    "as_of_date", "user_id", "user_name", "phone", "channel_raw", "vip_level",
    "distribution_level", "account_status_raw", "register_time", "last_login_time",
)
RECENCY = ("last_bet_day", "last_recharge_day", "last_withdraw_day", "b_gap", "r_gap")
LABELS_AND_FEATURES = (
    "state_4", "lifecycle_tag", "sub_state", "reason_code", "bet_drop", "rech_drop",
    "wd_rate_short", "wd_rate_long", "funding_type", "bonus_rate_rech", "bonus_rate_bet",
    "p_short", "p_long", "profit_reason_tag", "pay_fail_rate_short", "pay_fail_rate_long",
    "pay_friction_tag",
)
# Day-D measures in overview order (successful withdrawals before the total).
DAY_MEASURES = (
    "recharge_amt_success", "recharge_cnt_success", "recharge_cnt_total", "recharge_cnt_fail",
    "withdraw_amt_success", "withdraw_cnt_success", "withdraw_cnt_total", "withdraw_cnt_fail",
    "withdraw_cnt_reject", "bet_cnt", "bet_amt", "payout", "profit", "bonus_cnt", "bonus_amt",
)
LIFETIME = ("total_recharge_count", "total_recharge_amount")
OVERVIEW_COLUMNS = IDENTITY + RECENCY + LABELS_AND_FEATURES + DAY_MEASURES + LIFETIME


def user_overview(labelled: DataFrame) -> DataFrame:
    """Identity, recency, labels, features, day-D measures and lifetime deposits per known player.

    Day-D measures are NULL when the player has no profile row for D, and the
    lifetime figures NULL when the player made no dated deposit attempt, although
    the labels read both as 0.
    """
    return labelled.select(
        *IDENTITY, *RECENCY, *LABELS_AND_FEATURES,
        *[F.col(f"day_{m}").alias(m) for m in DAY_MEASURES],
        F.col("cum_recharge_count").alias("total_recharge_count"),
        F.col("cum_recharge_amount").alias("total_recharge_amount"),
    )


def snapshot_rows(overview: DataFrame, as_of: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """The overview rows that enter the history for D: registration known and dated <= D."""
    return overview.where(
        F.col("register_time").isNotNull() & (F.to_date("register_time") <= F.lit(as_of))
    ).withColumn("loaded_at", wall_clock(loaded_at).cast("timestamp"))
