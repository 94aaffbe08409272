"""The daily job end to end, export windows and player-record backfills.

``daily_batch_run`` chains the steps of one load date: load the day's new
files once, refresh phones of new players, rebuild and store the mart,
label every player for D (the day before the load date), add D to the
overview history, run the gates and publish a release. Every write goes to a
versioned or append-once table under ``work_dir``, so running the job twice
for the same date loads nothing new and publishes the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.functions.clean import wall_clock
from playerlens.operators import contacts as ct
from playerlens.operators import overview as ov
from playerlens.operators import quality as qa
from playerlens.plans import contacts as pc
from playerlens.plans import ingest as pi
from playerlens.plans import ops
from playerlens.plans.core import load_settings
from playerlens.plans.model import DEFAULT_AS_OF, AsOfModel, Mart, as_date
from playerlens.sources import ingest as ig
from playerlens.sources import release, storage
from playerlens.sources.specs import SOURCES, USER
from playerlens.sources.tables import RawExports, read_table

DEFAULT_LOAD_DATE = dt.date(2026, 4, 1)


# -- export windows ------------------------------------------------------------------

def _day(d: dt.date, back: int = 0) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(d - dt.timedelta(days=back), dt.time(0, 0, 0))
    return start, dt.datetime.combine(d, dt.time(23, 59, 59))


def extract_windows(as_of: dt.date, mode: str = "daily", run_time: dt.datetime | None = None,
                    weekly_extra: bool = False, registered: tuple[dt.date, dt.date] | None = None) -> list[tuple]:
    """The export windows one batch requests: (variant, source, time field, start, end).

    Daily: the day D for registrations, logins, bets and bonuses, and the three
    days up to D for deposits and withdrawals. Replay: one day D each, logins
    skipped. Realtime: the 30 minutes up to ``run_time``. ``weekly_extra`` adds
    the full exports (ten years of registrations, 30 days of orders).
    ``registered`` asks for the players registered between two dates, and for
    them alone.
    """
    if registered is not None:
        first, last = registered
        return [("user_reg_backfill", "user", "register_time", _day(first)[0], _day(last)[1])]
    if mode == "realtime":
        end = run_time or dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
        start = end - dt.timedelta(minutes=30)
        return [
            ("user_reg_realtime", "user", "register_time", start, end),
            ("user_login_realtime", "user", "last_login_time", start, end),
            ("recharge_realtime", "recharge", "created_time", start, end),
            ("withdraw_realtime", "withdraw", "apply_time", start, end),
            ("bet_realtime", "bet", "biz_date", start, end),
            ("bonus_realtime", "bonus", "claim_time", start, end),
        ]
    if mode == "replay":
        wins = [
            ("user_reg_daily", "user", "register_time", *_day(as_of)),
            ("recharge_daily", "recharge", "created_time", *_day(as_of)),
            ("withdraw_daily", "withdraw", "apply_time", *_day(as_of)),
        ]
    else:
        wins = [
            ("user_reg_daily", "user", "register_time", *_day(as_of)),
            ("user_login_daily", "user", "last_login_time", *_day(as_of)),
            ("recharge_window_3d", "recharge", "created_time", *_day(as_of, 2)),
            ("withdraw_window_3d", "withdraw", "apply_time", *_day(as_of, 2)),
        ]
    wins += [("bet_daily", "bet", "biz_date", *_day(as_of)), ("bonus_daily", "bonus", "claim_time", *_day(as_of))]
    if weekly_extra:
        wins += [
            ("user_full_weekly", "user", "register_time", *_day(as_of, 3649)),
            ("recharge_full_weekly", "recharge", "created_time", *_day(as_of, 29)),
            ("withdraw_full_weekly", "withdraw", "apply_time", *_day(as_of, 29)),
        ]
    return wins


def covered_records(mart: Mart, windows: list[tuple]) -> DataFrame:
    """(task_variant, source, record_key) of current facts whose time lies in a window (see :func:`extract_windows`) of their source.

    Each source is read once and filtered by the bounds of its own windows. A
    bet's date belongs to its key, so other dates' bets go before versions are compared.
    """
    bonus_amount = F.col("bonus_amt_raw").cast("string")
    facts = {
        "user": (lambda: mart.fact_user, F.col("user_id")),
        "recharge": (lambda: mart.fact_recharge, F.col("order_id")),
        "withdraw": (lambda: mart.fact_withdraw, F.col("withdraw_id")),
        "bet": (lambda: mart.fact_bet, F.concat_ws("|", "user_id", F.date_format("biz_date", "yyyy-MM-dd"), "bet_id")),
        "bonus": (lambda: mart.fact_bonus, F.concat_ws("|", "user_id", F.date_format("claim_time", "yyyy-MM-dd HH:mm:ss"), bonus_amount)),
    }
    covered = []
    for source, (fact, key) in facts.items():
        mine = {variant: F.col(field).cast("timestamp_ntz").between(wall_clock(start), wall_clock(end))
                for variant, of, field, start, end in windows if of == source}
        if not mine:
            continue
        variants = F.array_compact(F.array(*[F.when(inside, F.lit(variant)) for variant, inside in mine.items()]))
        rows = fact().where(reduce(or_, mine.values()))
        covered.append(rows.select(F.explode(variants).alias("task_variant"), F.lit(source).alias("source"), key.alias("record_key")))
    return reduce(DataFrame.unionByName, covered)


def window_rows(spark: SparkSession, data_dir: str, as_of=None, mode: str = "daily",
                run_time: dt.datetime | None = None, weekly_extra: bool = False,
                registered: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Records each export window of a batch covers, as the export would deliver them."""
    d = as_date(as_of)
    return covered_records(Mart(RawExports.load(spark, data_dir)), extract_windows(d, mode, run_time, weekly_extra, registered))


def user_full_backfill(spark: SparkSession, data_dir: str, start=None, end=None, landing_dir: str | None = None,
                       raw_dir: str | None = None) -> DataFrame:
    """Current records of players registered in [start, end] (unknown registration excluded).

    With ``landing_dir`` the range's players are loaded first from the exports
    that arrived there, each file once, into ``raw_dir``; player facts are then
    rebuilt over the stored rows and all rows loaded under ``raw_dir``.
    """
    first = as_date(start, dt.date(2026, 1, 1))
    last = as_date(end, DEFAULT_AS_OF)
    if landing_dir is not None:
        raw_dir = raw_dir or storage.run_path(spark, "raw")
        pi.load_player_range(spark, landing_dir, data_dir, first, last, raw_dir)
    raw = RawExports.load(spark, data_dir) if raw_dir is None else stored_plus_loaded(spark, data_dir, raw_dir)
    users = Mart(raw).fact_user
    return users.where(F.to_date("register_time").between(F.lit(first), F.lit(last)))


# -- the daily job -------------------------------------------------------------------

def stored_plus_loaded(spark: SparkSession, data_dir: str, raw_dir: str) -> RawExports:
    """The stored raw exports and ledger plus everything loaded under ``raw_dir``."""
    base = RawExports.load(spark, data_dir)
    frames = {}
    for spec, name in zip(SOURCES, ("users", "deposits", "withdrawals", "bets", "bonuses")):
        stored = getattr(base, name)
        added = ig.appended_raw(spark, raw_dir, spec)
        frames[name] = stored if added is None else stored.unionByName(added.select(*stored.columns))
    ledger = base.ledger
    added = ig.appended_ledger(spark, raw_dir)
    if added is not None:
        ledger = ledger.unionByName(added, allowMissingColumns=True)
    return RawExports(ledger=ledger, **frames)


def daily_batch_run(spark: SparkSession, landing_dir: str, data_dir: str, load_date=None,
                    run_time: dt.datetime | None = None, work_dir: str | None = None, mode: str = "daily",
                    sources: tuple[str, ...] = qa.ALL_SOURCES, publish: bool = True) -> DataFrame:
    """Run the daily job for one load date; returns the overview for D = load date - 1.

    ``mode`` is ``daily``, ``realtime`` or ``replay``; a replayed day has no login
    export, so its phones are not looked up and logins are not checked.
    ``sources`` are the exports to load and check. With ``publish`` the gates run
    and a new release is made, or an error raised; without it the overview is
    returned as computed and the live release and history stay as they are.
    """
    if mode not in ("daily", "realtime", "replay"):
        raise ValueError(f"unknown run mode {mode!r}")
    day = as_date(load_date, DEFAULT_LOAD_DATE)
    as_of = day - dt.timedelta(days=1)
    when = run_time or dt.datetime.combine(day, dt.time(1, 0))
    root = work_dir or storage.run_path(spark, "daily")
    raw_dir = os.path.join(root, "raw")

    pi.ingest_new_files(spark, landing_dir, data_dir, raw_dir, when, day, day, sources)

    raw = stored_plus_loaded(spark, data_dir, raw_dir)
    if mode != "replay":
        missing = ct.missing_phone_users(raw.users, raw.ledger, day, mode, False)
        pc.sync_phones(spark, data_dir, missing, when, os.path.join(root, "contacts"))

    mart, _ = ops.rebuild_mart(Mart(raw), os.path.join(root, "mart"))
    model = AsOfModel.of(mart, load_settings(spark, data_dir), as_of)
    if not publish:
        return model.overview
    labels_dir = os.path.join(root, "user_state_engine")
    storage.replace_date_slice(model.engine, labels_dir, "as_of_date", as_of)
    releases = os.path.join(root, "releases")
    ops.publish_for(spark, mart, model, releases, f"r{as_of:%Y%m%d}", when, os.path.join(root, "overview_history"),
                    sources=sources, check_login=mode != "replay")
    folder = release.current_release(spark, releases)
    published = spark.read.parquet(os.path.join(folder, "user_overview"))
    return published.select(*ov.OVERVIEW_COLUMNS)
