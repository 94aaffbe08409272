"""How the totals of past days changed as later exports came in.

With each load date some records get a new current version. What the new version
adds to its day, less what the old one had added to its own, is the change of that
load date. Running sums of the changes give every day's totals at every load date
without building the profile for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.clean import from_micros, not_blank, to_micros
from playerlens.operators import facts as fx
from playerlens.sources.specs import RECHARGE_SUCCESS, WITHDRAW_PAID

TOTALS = ("recharge_amt_success", "withdraw_amt_success", "bet_amt", "profit", "bonus_amt")


def _money(amount: str, status: str | None = None) -> Column:
    counted = F.coalesce(amount, F.lit(0.0))
    return to_micros(counted if status is None else F.when(F.col("status_raw") == status, counted).otherwise(0.0))


def _changes(staged: DataFrame, keys: list[str], order: list[Column], amounts: dict[str, Column]) -> DataFrame:
    """``biz_date``, ``load_date`` and what each changed by, for records with several versions."""
    version = F.struct(*[o.alias(f"o{k}") for k, o in enumerate(order)], F.struct("biz_date", *[a.alias(n) for n, a in amounts.items()]).alias("adds"))
    loaded = staged.where(not_blank(keys[-1])).select(*[F.col(k).alias(f"key_{k}") for k in keys], F.col("dt").alias("load_date"), version.alias("version"))
    record = [f"key_{k}" for k in keys]
    by_date = Window.partitionBy(*record).orderBy("load_date")
    # Dealt out by record once, which serves both the aggregate and the window.
    current = loaded.repartition(*record).groupBy(*record, "load_date").agg(F.max("version").alias("version")).withColumn("version", F.max("version").over(by_date))
    steps = current.select("load_date", F.col("version.adds").alias("new"), F.lag("version").over(by_date)["adds"].alias("old"))
    side = lambda name, sign: F.struct(F.col(f"{name}.biz_date").alias("biz_date"), *[(sign * F.col(f"{name}.{a}")).cast("decimal(38,0)").alias(a) for a in amounts])
    moved = steps.where(~F.col("new").eqNullSafe(F.col("old")))
    return moved.select("load_date", F.inline(F.array(side("new", 1), side("old", -1))))


def daily_total_revisions(stg_recharge: DataFrame, stg_withdraw: DataFrame, stg_bet: DataFrame, stg_bonus: DataFrame) -> DataFrame:
    """Per day and load date at which a total of the day changed: the five totals, to two decimals, and how late the change came."""
    parts = [
        _changes(stg_recharge, ["order_id"], fx.recharge_versions(), {"recharge_amt_success": _money("pay_amt_raw", RECHARGE_SUCCESS)}),
        _changes(stg_withdraw, ["withdraw_id"], fx.withdraw_versions(), {"withdraw_amt_success": _money("withdraw_amt_raw", WITHDRAW_PAID)}),
        _changes(stg_bet, ["user_id", "biz_date", "bet_id"], fx.bet_versions(), {"bet_amt": _money("bet_amt_raw"), "profit": _money("profit_amt_raw")}),
        stg_bonus.select("biz_date", F.col("dt").alias("load_date"), _money("bonus_amt_raw").alias("bonus_amt")),
    ]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part, allowMissingColumns=True)
    sums = changes.where("biz_date is not null").groupBy("biz_date", "load_date").agg(*[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in TOTALS])
    by_load = Window.partitionBy("biz_date").orderBy("load_date")
    # To whole cents, halves away from zero.
    totals = sums.select("biz_date", "load_date", F.struct(*[F.round(F.sum(t).over(by_load), -4).alias(t) for t in TOTALS]).alias("totals"))
    nothing = F.struct(*[F.lit(0).cast(totals.schema["totals"].dataType[t].dataType).alias(t) for t in TOTALS])
    revised = totals.withColumn("before", F.coalesce(F.lag("totals").over(by_load), nothing)).where("totals != before")
    return revised.select("biz_date", "load_date", F.datediff("load_date", "biz_date").alias("days_late"), *[from_micros(F.col("totals")[t]).alias(t) for t in TOTALS])
