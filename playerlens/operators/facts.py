"""Facts: the current version of every record.

``latest_by_key`` keeps, per key, the row with the greatest ordering tuple,
descending with NULLs last. Each fact orders its versions by time and file and
then by what reports count and sum, so tied versions give the same figures on
every run while a report reads, shuffles and sorts only the columns it uses.
It is a ``row_number() == 1`` filter over rows dealt out by key first. Orders and
bets have few versions each, so picking winners before the shuffle as well would
drop next to nothing, but sort every input split whole and spill it to disk. A
player may have many snapshots, and further per-key aggregates are needed in the
same pass (the greatest login over all versions): there the winner is the ``max``
of a struct of the ordering keys and the row, which every map task reduces to one
row per player before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.clean import not_blank


#: Stored bytes of the rows that one task sorts. In memory they take some twenty times as much, as tables are stored compressed.
TASK_BYTES = 8 << 20


def _tasks(df: DataFrame) -> list[int]:
    """How many tasks large tables are dealt out to; nothing where the session's own number will do or the size isn't known.

    With a fixed number the rows of one task, and the memory or disk that their sort takes, would grow with the table.
    """
    stored = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    wanted = -(-stored // TASK_BYTES)
    return [wanted] if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) < wanted and stored < 1 << 60 else []


def _dealt_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows dealt out by key. File hashes, a good part of a compressed row, travel as bytes and not as hexadecimal text."""
    tasks = _tasks(df)
    if "file_hash" not in df.columns:
        return df.repartition(*tasks, *keys)
    text, packed = F.col("file_hash"), F.when(F.col("file_hash").rlike("^([0-9a-f]{2})+$"), F.unhex("file_hash"))
    moved = df.withColumns({"_hash": packed, "file_hash": F.when(packed.isNull(), text)}).repartition(*tasks, *keys)
    return moved.withColumn("file_hash", F.coalesce(F.lower(F.hex("_hash")), text)).select(*df.columns)


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    extra_aggs: dict[str, Column] | None = None,
    deal: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (NULLs lowest).

    ``extra_aggs`` maps column names to further aggregates over the same groups;
    each replaces (or adds) that column of the winning row, and rows tied on
    ``order`` are then ordered by all of their columns. ``deal`` names the keys
    by which rows are dealt out, if not all.
    """
    columns = df.columns
    if not extra_aggs:
        first = F.row_number().over(Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in order]))
        return _dealt_out(df, deal or keys).withColumn("_rank", first).where(F.col("_rank") == 1).drop("_rank")
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
    )
    aggs = [F.max(packed).alias("_win")] + [a.alias(f"_x_{n}") for n, a in extra_aggs.items()]
    agg = df.groupBy(*keys).agg(*aggs)
    return agg.select(
        *[
            F.col(f"_x_{name}" if name in extra_aggs else f"_win._row.{name}").alias(name)
            for name in columns
        ],
        *[F.col(f"_x_{n}").alias(n) for n in extra_aggs if n not in columns],
    )


def fact_user(stg_user: DataFrame) -> DataFrame:
    """Current player record: the newest version's attributes, all-time latest login.

    Version order: ``coalesce(last_login_time, register_time)``, then
    ``ingested_at``, then ``file_hash``. The login is the greatest over every
    version, computed in the same aggregate (no self join).
    """
    return latest_by_key(
        stg_user,
        ["user_id"],
        [F.coalesce("last_login_time", "register_time"), F.col("ingested_at"), F.col("file_hash")],
        extra_aggs={"last_login_time": F.max("last_login_time")},
    )


def user_login_latest(stg_user: DataFrame) -> DataFrame:
    """Latest parsed login per player over all exported versions."""
    return stg_user.groupBy("user_id").agg(F.max("last_login_time").alias("last_login_time_latest"))


def recharge_order() -> list[Column]:
    """Version order of deposit orders: payment (else creation) time, load time, file."""
    return [F.coalesce("pay_time", "created_time"), F.col("ingested_at"), F.col("file_hash")]


def recharge_versions() -> list[Column]:
    return [*recharge_order(), *map(F.col, ("user_id", "status_raw", "pay_amt_raw", "biz_date"))]


def withdraw_versions() -> list[Column]:
    """Newest of finish, submit, apply time; then load time, file and figures."""
    return [F.coalesce("finish_time", "submit_time", "apply_time"),
            *map(F.col, ("ingested_at", "file_hash", "user_id", "status_raw", "withdraw_amt_raw", "biz_date"))]


def bet_versions() -> list[Column]:
    """Latest load time, then file and figures."""
    return [F.col(c) for c in ("ingested_at", "file_hash", "bet_amt_raw", "payout_amt_raw", "profit_amt_raw")]


def fact_recharge(stg_recharge: DataFrame) -> DataFrame:
    """Current deposit order: newest ``coalesce(pay_time, created_time)``, then load time."""
    return latest_by_key(stg_recharge.where(not_blank("order_id")), ["order_id"], recharge_versions())


def fact_bet(stg_bet: DataFrame) -> DataFrame:
    """Current bet per (player, bet date, bet ID): the latest loaded version."""
    return latest_by_key(stg_bet.where(not_blank("bet_id")), ["user_id", "biz_date", "bet_id"], bet_versions())


#: Tasks that share the bets of one day when they are dealt out by day.
DAY_PARTS = 8


def fact_bet_by_day(stg_bet: DataFrame) -> DataFrame:
    """:func:`fact_bet` with each day's bets in a few partitions, ready to be stored by day without another shuffle."""
    parted = stg_bet.where(not_blank("bet_id")).withColumn("_part", F.pmod(F.xxhash64("user_id"), F.lit(DAY_PARTS)))
    return latest_by_key(parted, ["biz_date", "_part", "user_id", "bet_id"], bet_versions(), deal=["biz_date", "_part"]).drop("_part")


def fact_withdraw(stg_withdraw: DataFrame) -> DataFrame:
    """Current withdrawal: newest of finish, submit, apply time; then load time."""
    return latest_by_key(stg_withdraw.where(not_blank("withdraw_id")), ["withdraw_id"], withdraw_versions())


def fact_bonus(stg_bonus: DataFrame) -> DataFrame:
    """Every staged claim of the authoritative files; no row-level deduplication."""
    return stg_bonus
