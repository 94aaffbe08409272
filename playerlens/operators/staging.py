"""Staging: type the raw string exports, one output row per input row.

Rows whose cleaned player ID is NULL or empty are dropped; exact repeats stay.
Each staged table carries ``biz_date`` (the source's business date) and the
four load columns, so later steps can order versions and trace files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.clean import (
    clean_id,
    clean_order_id,
    not_blank,
    parse_amount,
    parse_date,
    parse_int,
    parse_timestamp,
    unescape_text,
)
from playerlens.sources.specs import LOAD_COLUMNS

LOAD = LOAD_COLUMNS


def _keep_players(df: DataFrame) -> DataFrame:
    return df.where(not_blank("user_id"))


def stage_user(raw: DataFrame) -> DataFrame:
    """Typed player snapshots dated by registration."""
    reg = parse_timestamp("register_time")
    out = raw.select(
        clean_id("user_id").alias("user_id"),
        "user_name", "phone", "bank_card",
        clean_id("parent_user_id").alias("parent_user_id"),
        parse_int("vip_level").alias("vip_level"),
        parse_int("distribution_level").alias("distribution_level"),
        "channel_raw",
        reg.alias("register_time"),
        "register_ip",
        parse_timestamp("last_login_time").alias("last_login_time"),
        parse_timestamp("first_recharge_time").alias("first_recharge_time"),
        parse_amount("turnover_amt_raw").alias("turnover_amt_raw"),
        parse_amount("lifetime_recharge_amt_raw").alias("lifetime_recharge_amt_raw"),
        parse_amount("lifetime_withdraw_amt_raw").alias("lifetime_withdraw_amt_raw"),
        parse_amount("cash_balance_raw").alias("cash_balance_raw"),
        parse_amount("jcoin_balance_raw").alias("jcoin_balance_raw"),
        "account_status_raw",
        *LOAD,
    ).withColumn("biz_date", F.to_date("register_time"))
    return _keep_players(out).select(*_STAGE_USER_ORDER)


_STAGE_USER_ORDER = [
    "user_id", "user_name", "phone", "bank_card", "parent_user_id", "vip_level",
    "distribution_level", "channel_raw", "register_time", "register_ip", "last_login_time",
    "first_recharge_time", "turnover_amt_raw", "lifetime_recharge_amt_raw",
    "lifetime_withdraw_amt_raw", "cash_balance_raw", "jcoin_balance_raw", "account_status_raw",
    "biz_date", *LOAD_COLUMNS,
]


def stage_recharge(raw: DataFrame) -> DataFrame:
    """Typed deposit order versions dated by creation time (not payment)."""
    out = raw.select(
        clean_id("user_id").alias("user_id"),
        "channel_source", "user_nickname",
        parse_amount("user_lifetime_recharge").alias("user_lifetime_recharge"),
        parse_amount("user_lifetime_withdraw").alias("user_lifetime_withdraw"),
        "phone",
        parse_timestamp("created_time").alias("created_time"),
        clean_order_id("order_id").alias("order_id"),
        clean_order_id("third_order_id").alias("third_order_id"),
        parse_amount("gain_amt_raw").alias("gain_amt_raw"),
        parse_amount("pay_amt_raw").alias("pay_amt_raw"),
        parse_amount("gift_amt_raw").alias("gift_amt_raw"),
        "pay_method", "status_raw",
        parse_timestamp("pay_time").alias("pay_time"),
        "pay_channel", "is_first_recharge_raw",
        parse_timestamp("register_time").alias("register_time"),
        *LOAD,
    )
    out = out.select(*out.columns[:18], F.to_date("created_time").alias("biz_date"), *LOAD_COLUMNS)
    return _keep_players(out)


def stage_bet(raw: DataFrame) -> DataFrame:
    """Typed bet rows dated by the export's date column."""
    out = raw.select(
        parse_date("bet_date").alias("biz_date"),
        clean_id("bet_id").alias("bet_id"),
        "channel_source",
        clean_id("user_id").alias("user_id"),
        "user_phone", "game_type", "platform_name", "sub_game_name", "currency",
        parse_amount("bet_amt_raw").alias("bet_amt_raw"),
        parse_amount("payout_amt_raw").alias("payout_amt_raw"),
        parse_amount("profit_amt_raw").alias("profit_amt_raw"),
        *LOAD,
    )
    return _keep_players(out)


def stage_withdraw(raw: DataFrame) -> DataFrame:
    """Typed withdrawal versions dated by finish time (NULL while unfinished)."""
    out = raw.select(
        clean_id("withdraw_id").alias("withdraw_id"),
        clean_id("user_id").alias("user_id"),
        "channel_source",
        clean_id("withdraw_order_id").alias("withdraw_order_id"),
        clean_id("platform_order_id").alias("platform_order_id"),
        parse_amount("withdraw_amt_raw").alias("withdraw_amt_raw"),
        "first_withdraw_raw",
        parse_amount("fee_amt_raw").alias("fee_amt_raw"),
        parse_amount("arrival_amt_raw").alias("arrival_amt_raw"),
        "status_raw",
        unescape_text("reject_reason").alias("reject_reason"),
        unescape_text("withdraw_info").alias("withdraw_info"),
        "pay_channel",
        parse_timestamp("apply_time").alias("apply_time"),
        parse_timestamp("submit_time").alias("submit_time"),
        parse_timestamp("finish_time").alias("finish_time"),
        *LOAD,
    )
    out = out.select(*out.columns[:16], F.to_date("finish_time").alias("biz_date"), *LOAD_COLUMNS)
    return _keep_players(out)


def authoritative_bonus_file(ledger: DataFrame) -> DataFrame:
    """The one bonus file that counts per load date.

    Preference: variant exactly ``bonus_daily``; then the newest export time
    (``created_at``, else ``inserted_at``); then most rows (NULL as 0); then the
    greatest hash. The ledger has one row per file and date, so this window over
    ``dt`` sees at most a few hundred files per date.
    """
    bonus = ledger.where(F.col("source") == "bonus")
    rank = Window.partitionBy("dt").orderBy(
        F.when(F.col("task_variant") == "bonus_daily", 1).otherwise(0).desc(),
        F.coalesce("created_at", "inserted_at").desc_nulls_last(),
        F.coalesce("rows", F.lit(0)).desc(),
        F.col("hash").desc_nulls_last(),
    )
    return (
        bonus.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .select("dt", F.col("hash").alias("file_hash"))
    )


def stage_bonus(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Typed bonus claims of each load date's authoritative file, dated by claim time.

    The authoritative-file list has one row per load date, so it is broadcast
    into a semi join that filters the claims without shuffling them.
    """
    chosen = F.broadcast(authoritative_bonus_file(ledger))
    kept = raw.join(chosen, on=["dt", "file_hash"], how="left_semi")
    out = kept.select(
        clean_id("user_id").alias("user_id"),
        parse_amount("bonus_amt_raw").alias("bonus_amt_raw"),
        parse_timestamp("claim_time").alias("claim_time"),
        "bonus_type",
        parse_timestamp("register_time").alias("register_time"),
        "register_ip",
        parse_timestamp("first_recharge_time").alias("first_recharge_time"),
        "channel_id",
        *LOAD,
    )
    out = out.select(*out.columns[:8], F.to_date("claim_time").alias("biz_date"), *LOAD_COLUMNS)
    return _keep_players(out)
