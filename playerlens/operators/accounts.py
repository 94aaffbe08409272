"""Accounts that probably belong to one person, linked by shared phones and registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.functions.clean import from_micros, to_micros
from playerlens.operators.components import connected_components
from playerlens.operators.contacts import normalize_value, phone_status
from playerlens.sources.specs import RECHARGE_SUCCESS


def account_links(stg_user: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all players who share a valid phone, or an address and date of registration.

    Everyone who shares a value is linked to the least player ID with it, so a
    value shared by many gives as many links as players, not all pairs.
    """
    phone = normalize_value(F.col("phone"))
    shared = F.array(
        F.when(phone_status(phone) == "valid", F.struct(F.lit("phone").alias("kind"), phone.alias("value"), F.lit(None).cast("date").alias("day"))),
        F.when(F.col("register_ip").rlike(r"\S") & F.col("biz_date").isNotNull(),
               F.struct(F.lit("registration").alias("kind"), F.col("register_ip").alias("value"), F.col("biz_date").alias("day"))))
    holders = stg_user.select("user_id", F.explode(F.array_compact(shared)).alias("shared")).distinct()
    least = holders.groupBy("shared").agg(F.min("user_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return holders.join(least, "shared").where("user_id != a").select("a", F.col("user_id").alias("b")).distinct()


def multi_account_groups(stg_user: DataFrame, fact_bonus: DataFrame, fact_recharge: DataFrame) -> DataFrame:
    """Per player: the group of linked accounts, its size, and the bonuses and paid deposits of all its accounts."""
    nodes = connected_components(account_links(stg_user))
    players = stg_user.select("user_id").distinct()
    grouped = players.join(nodes, players["user_id"] == nodes["node"], "left").select("user_id", F.coalesce("root", "user_id").alias("group_id"))

    nothing = F.lit(0).cast("decimal(38,0)")
    money = lambda c: to_micros(F.coalesce(c, F.lit(0.0)))
    bonuses = fact_bonus.select("user_id", money("bonus_amt_raw").alias("bonus"), nothing.alias("paid"))
    deposits = fact_recharge.where(F.col("status_raw") == RECHARGE_SUCCESS).select("user_id", nothing.alias("bonus"), money("pay_amt_raw").alias("paid"))
    sums = bonuses.unionByName(deposits).groupBy("user_id").agg(F.sum("bonus").alias("bonus"), F.sum("paid").alias("paid"))
    totals = grouped.join(sums, "user_id", "left").groupBy("group_id").agg(
        F.count("*").alias("players"), from_micros(F.coalesce(F.sum("bonus"), nothing)).alias("bonus_amt"), from_micros(F.coalesce(F.sum("paid"), nothing)).alias("recharge_amt"))
    return grouped.join(totals, "group_id").select("user_id", "group_id", "players", "bonus_amt", "recharge_amt")
