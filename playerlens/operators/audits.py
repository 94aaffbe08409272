"""Audits of loading: files that were lost or loaded in part, and planned exports that never arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlens.sources.tables import RawExports

#: Planned exports: name, its source, days before the export's date on which the window starts, only on Sundays.
PLANNED = (
    ("user_reg_daily", "user", 0, False),
    ("user_login_daily", "user", 0, False),
    ("bet_daily", "bet", 0, False),
    ("bonus_daily", "bonus", 0, False),
    ("recharge_window_3d", "recharge", 2, False),
    ("withdraw_window_3d", "withdraw", 2, False),
    ("user_full_weekly", "user", 3649, True),
    ("recharge_full_weekly", "recharge", 29, True),
    ("withdraw_full_weekly", "withdraw", 29, True),
)


def load_audit(raw: RawExports) -> DataFrame:
    """Recorded and stored rows of every file in the ledger or a raw table, with a verdict.

    Raw rows are counted per file before the shuffle, so a large file is no hot group.
    """
    files = raw.ledger.select("dt", "source", "hash", F.col("rows").cast("bigint").alias("ledger_rows"), F.lit(True).alias("entry"), F.lit(0).cast("bigint").alias("raw_rows"))
    tables = {"user": raw.users, "recharge": raw.deposits, "withdraw": raw.withdrawals, "bet": raw.bets, "bonus": raw.bonuses}
    for source, table in tables.items():
        counts = table.groupBy("dt", F.col("file_hash").alias("hash")).agg(F.count("*").alias("raw_rows"))
        files = files.unionByName(counts.withColumn("source", F.lit(source)), allowMissingColumns=True)
    both = files.groupBy("dt", "source", "hash").agg(
        F.max("ledger_rows").alias("ledger_rows"), F.sum("raw_rows").alias("raw_rows"), F.max("entry").alias("entry"))
    recorded, stored = F.col("ledger_rows"), F.col("raw_rows")
    status = (F.when(F.col("entry").isNull(), "unrecorded").when(recorded.isNull(), "uncounted").when(recorded == stored, "ok")
              .when(stored == 0, "lost").when(stored < recorded, "partial").otherwise("excess"))
    return both.select("dt", "source", "hash", "ledger_rows", "raw_rows", status.alias("status"))


def planned_exports(days: DataFrame) -> DataFrame:
    """The exports due for each ``biz_date``, with the window each should cover."""
    plan = F.array(*[F.struct(F.lit(name).alias("task_variant"), F.lit(source).alias("source"), F.lit(back).alias("back"), F.lit(weekly).alias("weekly"))
                     for name, source, back, weekly in PLANNED])
    due = days.select("biz_date", F.inline(plan)).where(~F.col("weekly") | (F.dayofweek("biz_date") == 1))
    return due.select(
        "biz_date", "source", "task_variant", F.date_sub("biz_date", F.col("back")).cast("timestamp_ntz").alias("window_start"),
        (F.date_add("biz_date", 1).cast("timestamp_ntz") - F.expr("interval 1 second")).alias("window_end"))


def missed_exports(ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every export planned for [first, last]: ``loaded``, ``covered`` by a wider load, or ``missing``.

    A window is covered if, among the loads that start no later, the latest end
    is no earlier than its own. That is a running maximum over window starts, so
    no export is paired with every file.
    """
    days = ledger.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("biz_date"))
    key = ["source", "task_variant", "window_start", "window_end"]
    known = ledger.select(*key).dropna()
    exact = known.groupBy(*key).agg(F.count("*").alias("files"))
    planned = planned_exports(days).join(exact, key, "left").withColumn("files", F.coalesce("files", F.lit(0).cast("bigint")))

    # Login exports hold other players than the remaining player exports, so neither covers the other.
    logins = ((F.col("source") == "user") & F.startswith("task_variant", F.lit("user_login_"))).alias("logins")
    reach = known.groupBy("source", logins, "window_start").agg(F.max("window_end").alias("reach"))
    rows = planned.select("*", logins).unionByName(reach, allowMissingColumns=True)
    so_far = Window.partitionBy("source", "logins").orderBy("window_start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    status = F.when(F.col("files") > 0, "loaded").when(F.col("furthest") >= F.col("window_end"), "covered").otherwise("missing")
    return rows.withColumn("furthest", F.max("reach").over(so_far)).where("biz_date is not null").select(
        "biz_date", "source", "task_variant", "window_start", "window_end", "files", status.alias("status"))
