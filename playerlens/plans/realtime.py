"""Half-hourly runs over stored exports: fold what has arrived since the last run, and publish when it is time.

A run records what readers see after it. Runs already recorded are skipped, so a
stopped series goes on where it ended.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.functions.clean import from_micros, to_micros, wall_clock
from playerlens.operators import incremental as inc
from playerlens.plans import incremental as pinc
from playerlens.plans import ops
from playerlens.plans.core import load_settings
from playerlens.plans.model import AsOfModel
from playerlens.session import stored_step
from playerlens.sources import release, storage
from playerlens.sources.tables import RawExports

STEP = dt.timedelta(minutes=30)
RUN_SCHEMA = T.StructType([
    T.StructField("run_time", T.TimestampNTZType()), T.StructField("published", T.BooleanType()), T.StructField("as_of_date", T.DateType()),
    T.StructField("players", T.LongType()), T.StructField("paid_total", T.DoubleType()), T.StructField("bonus_total", T.DoubleType())])


def _arrived(raw: RawExports, when: Column, listed: Column) -> RawExports:
    """The export rows and ledger rows whose load times fulfil a condition each."""
    kept = raw.where_loaded(when)
    return RawExports(kept.users, kept.deposits, kept.withdrawals, kept.bets, kept.bonuses, raw.ledger.where(listed))


def _busy_runs(raw: RawExports, first: dt.datetime, last: dt.datetime) -> dict[int, tuple[str, ...]]:
    """The numbers of the runs before which anything arrived since the run before, and the facts that it can change.

    New ledger rows can change which bonus file counts.
    """
    exports = zip(pinc.FACT_TABLES, (raw.users, raw.deposits, raw.withdrawals, raw.bets, raw.bonuses))
    times = [t.select(F.lit(fact).alias("fact"), F.col("ingested_at").alias("at")) for fact, t in exports]
    times.append(raw.ledger.select(F.lit("bonus").alias("fact"), F.col("inserted_at").alias("at")))
    seconds = F.timestamp_diff("SECOND", wall_clock(first), F.col("at"))
    late = reduce(DataFrame.unionByName, times).where((F.col("at") > wall_clock(first)) & (F.col("at") <= wall_clock(last)))
    run = F.ceil((seconds + F.when(F.date_trunc("second", "at") < F.col("at"), 1).otherwise(0)) / STEP.total_seconds())
    found = {tuple(r) for r in late.select(run, "fact").distinct().collect()}  # a few for each run
    return {number: tuple(fact for fact in pinc.FACT_TABLES if (number, fact) in found) for number, _ in found}


def _published_figures(spark: SparkSession, releases: str) -> tuple:
    """As-of date, players, paid deposits and day bonuses of the current release; all None before the first."""
    folder = release.current_release(spark, releases)
    if folder is None:
        return (None,) * 4
    total = lambda name: from_micros(F.coalesce(F.sum(to_micros(F.coalesce(name, F.lit(0.0)))), F.lit(0)))
    return tuple(spark.read.parquet(os.path.join(folder, "user_overview")).agg(F.max("as_of_date"), F.count("*"), total("total_recharge_amount"), total("bonus_amt")).first())


def realtime_releases(spark: SparkSession, data_dir: str, first_run: dt.datetime | None = None, last_run: dt.datetime | None = None,
                      force_publish: bool = False, work_dir: str | None = None) -> DataFrame:
    """One row per half-hourly run: whether it published, and what the release that is current after it holds.

    A run sees what was loaded by its start. It publishes in even hours, or always
    with ``force_publish``, unless the gates block it; the release before then stays.
    """
    first = first_run or dt.datetime(2026, 3, 31)
    last = last_run or dt.datetime(2026, 3, 31, 5, 30)
    root = work_dir or storage.run_path(spark, "realtime")
    runs, releases, state = (os.path.join(root, name) for name in ("runs", "releases", "state"))
    raw, settings = RawExports.load(spark, data_dir), load_settings(spark, data_dir)
    busy = _busy_runs(raw, first, last)
    known = storage.committed_batches(spark, runs)
    facts, profile, model, before = None, None, None, None
    for number in range(int((last - first) / STEP) + 1):
        now = first + number * STEP
        name = f"{now:%Y%m%d%H%M}"
        if name in known:
            before = now
            continue
        by_now = lambda column: F.col(column) <= wall_clock(now)
        seen = _arrived(raw, by_now("ingested_at"), by_now("inserted_at"))
        if facts is None and before is None:
            facts, profile = pinc.initial_state(seen, state, inc.PROFILE_COLUMNS)
        else:
            if facts is None:  # go on from the stored state
                like = inc.build(raw, inc.PROFILE_COLUMNS)
                facts, profile = pinc.read_facts(spark, state, like), pinc.read_profile(spark, state, inc.profile_for(like))
            if number in busy:
                since = lambda column: by_now(column) & (F.col(column) > wall_clock(now - STEP))
                new = _arrived(raw, since("ingested_at"), since("inserted_at"))
                facts, profile, _ = pinc.apply_batch(facts, profile, new, seen.bonuses, seen.ledger, state, name, busy[number])
                model = None
        published = False
        if force_publish or now.hour % 2 == 0:
            mart = ops.StoredMart(seen)
            for layer, rows in {"fact_user": facts.fact_user(), "fact_recharge": facts.recharge, "fact_withdraw": facts.withdraw, "fact_bet": facts.bet,
                                "fact_bonus": facts.bonus, "profile": profile}.items():
                mart.set(layer, rows)
            if model is None or model.as_of != now.date():
                model = AsOfModel.of(mart, settings, now.date())
                model.__dict__["labelled"] = stored_step(model.labelled, "labelled")  # shared by all runs until something arrives
            try:
                ops.publish_for(spark, mart, model, releases, f"rt{name}", now, os.path.join(root, "overview_history"), labels_stored=True)
                published = True
            except release.PublishBlocked:
                pass
        row = (now, published, *_published_figures(spark, releases))
        storage.append_batch(spark.createDataFrame([row], RUN_SCHEMA), runs, name)
        before = now
    wanted = {f"{first + k * STEP:%Y%m%d%H%M}" for k in range(int((last - first) / STEP) + 1)}
    done = storage.read_batches(spark, runs, RUN_SCHEMA, RUN_SCHEMA.fieldNames(), wanted)
    return done if done is not None else spark.createDataFrame([], RUN_SCHEMA)
