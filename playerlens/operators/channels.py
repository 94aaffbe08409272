"""Payment channels whose deposits get stuck, and the daily business of acquisition channels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.clean import from_micros, safe_ratio, to_micros
from playerlens.operators.features import Settings
from playerlens.sources.specs import RECHARGE_PENDING


def pay_channel_friction(fact_recharge: DataFrame, s: Settings, first: dt.date, last: dt.date) -> DataFrame:
    """Per date of [first, last] and channel with orders in the long window: stuck orders, failure rates and a friction tag.

    Orders collapse to one row per channel, player and day before they are
    repeated for the dates whose windows hold them.
    """
    short, long = max(s.pf_s or 0, 0), max(s.pf_l or 0, 0)
    widest = max(short, long, 1)
    stuck = F.col("status_raw") == RECHARGE_PENDING
    daily = fact_recharge.where(F.col("biz_date").between(F.lit(first - dt.timedelta(days=widest - 1)), F.lit(last))).groupBy("pay_channel", "biz_date", "user_id").agg(
        F.count("*").alias("n"), F.count_if(stuck).alias("n_stuck"), F.sum(F.when(stuck, to_micros(F.coalesce("pay_amt_raw", F.lit(0.0))))).alias("amt"))
    dates = F.sequence(F.greatest("biz_date", F.lit(first)), F.least(F.date_add("biz_date", widest - 1), F.lit(last)))
    rows = daily.withColumn("as_of_date", F.explode(dates)).withColumn("age", F.datediff("as_of_date", "biz_date"))
    within = lambda days, value: F.sum(F.when(F.col("age") < days, F.col(value)))
    sums = rows.groupBy("as_of_date", "pay_channel").agg(
        within(long, "n").alias("orders"), F.coalesce(within(long, "n_stuck"), F.lit(0)).alias("stuck"),
        F.countDistinct(F.when((F.col("age") < long) & (F.col("n_stuck") > 0), F.col("user_id"))).alias("stuck_players"),
        from_micros(F.coalesce(within(long, "amt"), F.lit(0))).alias("stuck_amt"),
        safe_ratio(within(short, "n_stuck"), within(short, "n")).alias("fail_rate_short"))
    rates = sums.where("orders > 0").withColumn("fail_rate_long", safe_ratio("stuck", "orders"))
    limit = F.lit(s.pay_fail_th).cast("double")
    tag = F.when(F.col("fail_rate_short") >= limit, "acute").when(F.col("fail_rate_long") >= limit, "persistent").otherwise("normal")
    return rates.select("as_of_date", "pay_channel", "orders", "stuck", "stuck_players", "stuck_amt", "fail_rate_short", "fail_rate_long", tag.alias("friction_tag"))


def channel_daily_report(fact_user: DataFrame, profile: DataFrame, channel_map: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day and standard channel: sign-ups, first deposits, active players, money in and out, the house's gaming result and bonus cost.

    Players without a record or a channel count under NULL.
    """
    dictionary = channel_map.select(F.col("raw_channel").alias("raw"), F.col("std_channel").alias("std"))
    players = fact_user.join(dictionary, F.col("channel_raw") == F.col("raw"), "left").select(
        "user_id", F.when(F.col("raw").isNotNull(), F.col("std")).otherwise(F.col("channel_raw")).alias("std_channel"), F.to_date("register_time").alias("registered"))
    one = lambda condition: F.when(condition, 1).otherwise(0)
    paid = F.when(F.col("recharge_cnt_success") > 0, F.col("biz_date"))
    days = profile.withColumn("first_paid", F.min(paid).over(Window.partitionBy("user_id"))).where(F.col("biz_date").between(F.lit(first), F.lit(last)))
    active = days.join(players, "user_id", "left").select(
        "biz_date", "std_channel", F.lit(0).alias("sign_ups"), one(F.col("first_paid") == F.col("biz_date")).alias("first_payers"),
        one((F.col("bet_cnt") > 0) | (F.col("recharge_cnt_success") > 0)).alias("active_players"), to_micros("recharge_amt_success").alias("recharge_amt"),
        to_micros("withdraw_amt_success").alias("withdraw_amt"), to_micros(-F.col("profit")).alias("house_profit"), to_micros("bonus_amt").alias("bonus_amt"))
    joined = players.where(F.col("registered").between(F.lit(first), F.lit(last))).select(F.col("registered").alias("biz_date"), "std_channel", F.lit(1).alias("sign_ups"))
    rows = active.unionByName(joined, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    money = lambda name: from_micros(F.coalesce(F.sum(name), F.lit(0))).alias(name)
    return rows.groupBy("biz_date", "std_channel").agg(*map(count, ("sign_ups", "first_payers", "active_players")),
                                                       *map(money, ("recharge_amt", "withdraw_amt", "house_profit", "bonus_amt")))
