"""Runnable jobs for operations: gates, history, reports, rebuild and publish.

Like ``plans.core``, every job reads a table folder and takes dates and
output locations as arguments; written tables go to versioned folders under
the session's shared work folder unless a location is given.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.functions.clean import wall_clock
from playerlens.operators import analytics as an
from playerlens.operators import facts as fx
from playerlens.operators import overview as ov
from playerlens.operators import quality as qa
from playerlens.operators import referrals as rf
from playerlens.plans.core import load_mart, load_model, load_settings
from playerlens.plans.model import DEFAULT_AS_OF, AsOfModel, DateRangeModel, Mart, as_date, date_range
from playerlens.sources import release, storage
from playerlens.sources.tables import read_table

HISTORY_COLUMNS = list(ov.OVERVIEW_COLUMNS) + ["loaded_at"]


def default_loaded_at(as_of: dt.date) -> dt.datetime:
    """Load time used when none is given: midnight after D."""
    return dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())


# -- gates ---------------------------------------------------------------------

def gate_non_empty(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    m = load_model(spark, data_dir, as_of)
    return qa.gate_non_empty(m.overview, m.as_of)


def gate_not_null(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    m = load_model(spark, data_dir, as_of)
    return qa.gate_not_null(m.overview, m.as_of)


def gate_date_range(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    m = load_model(spark, data_dir, as_of)
    return qa.gate_date_range(m.overview, m.as_of)


def gate_label_domain(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return qa.gate_label_domain(load_model(spark, data_dir, as_of).engine)


def gate_login_freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return qa.gate_login_freshness(load_mart(spark, data_dir).fact_user, as_date(as_of))


def gate_bonus_reconciliation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    m = load_mart(spark, data_dir)
    return qa.gate_bonus_reconciliation(m.fact_bonus, m.profile, as_date(as_of))


def gate_status_drift(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    m = load_mart(spark, data_dir)
    return qa.gate_status_drift(m.stage_recharge, m.stage_withdraw, as_date(as_of))


def gates_for(mart: Mart, model: AsOfModel, sources=qa.ALL_SOURCES, check_login=True, check_drift=True) -> DataFrame:
    return qa.quality_gates(
        model.overview, model.engine, mart.fact_user, mart.fact_bonus, mart.profile,
        mart.stage_recharge, mart.stage_withdraw, model.as_of, sources, check_login, check_drift,
    )


def quality_gates(spark: SparkSession, data_dir: str, as_of=None, sources=qa.ALL_SOURCES,
                  check_login: bool = True, check_drift: bool = True) -> DataFrame:
    mart = load_mart(spark, data_dir)
    model = AsOfModel.of(mart, load_settings(spark, data_dir), as_date(as_of))
    return gates_for(mart, model, sources, check_login, check_drift)


def run_summary(spark: SparkSession, data_dir: str, as_of=None, load_date=None) -> DataFrame:
    mart = load_mart(spark, data_dir)
    model = AsOfModel.of(mart, load_settings(spark, data_dir), as_date(as_of))
    batch = as_date(load_date, model.as_of + dt.timedelta(days=1))
    return an.run_summary(model.overview, mart.stage_user, mart.stage_recharge, mart.stage_withdraw, batch)


# -- history -------------------------------------------------------------------

def history_schema(overview: DataFrame) -> T.StructType:
    return T.StructType([*overview.schema.fields, T.StructField("loaded_at", T.TimestampType(), True)])


def daily_snapshot(spark: SparkSession, data_dir: str, as_of=None, loaded_at: dt.datetime | None = None,
                   history_dir: str | None = None) -> DataFrame:
    """Replace date D of the overview history with the players registered by D; return that date."""
    m = load_model(spark, data_dir, as_of)
    table = history_dir or storage.run_path(spark, "overview_history")
    rows = ov.snapshot_rows(m.overview, m.as_of, loaded_at or default_loaded_at(m.as_of))
    return storage.replace_date_slice(rows.select(*HISTORY_COLUMNS), table, "as_of_date", m.as_of)


def range_overview(spark: SparkSession, data_dir: str, dates: list[dt.date]) -> DataFrame:
    """The overview for many dates at once (one row per player and date)."""
    return DateRangeModel.of_range(load_mart(spark, data_dir), load_settings(spark, data_dir), dates).overview


def range_history(spark: SparkSession, data_dir: str, dates: list[dt.date], loaded_at: dt.datetime | None) -> DataFrame:
    """History rows for many dates: each date's overview, players registered by that date."""
    overview = range_overview(spark, data_dir, dates)
    kept = overview.where(F.col("register_time").isNotNull() & (F.to_date("register_time") <= F.col("as_of_date")))
    stamp = wall_clock(loaded_at).cast("timestamp") if loaded_at else (
        F.to_timestamp(F.date_add("as_of_date", 1)))
    return kept.withColumn("loaded_at", stamp).select(*HISTORY_COLUMNS)


def snapshot_backfill(spark: SparkSession, data_dir: str, start=None, end=None, loaded_at: dt.datetime | None = None,
                      resume: bool = True, history_dir: str | None = None) -> DataFrame:
    """History for every date of [start, end], computed in one plan and written as one slice per date.

    With ``resume`` the dates up to the latest date already in the history keep
    their slices. All dates of the run are written by a single job and then
    marked committed, so a run that stops early leaves no partial date.
    """
    first = as_date(start, dt.date(2026, 3, 1))
    last = as_date(end, DEFAULT_AS_OF)
    table = history_dir or storage.run_path(spark, "overview_history")
    wanted = date_range(first, last)
    todo = wanted
    if resume:
        done = storage.slice_values(spark, table, "as_of_date")
        if done:
            todo = [d for d in wanted if d > max(done)]
    rows = range_history(spark, data_dir, todo or [last], loaded_at)
    if todo:
        storage.replace_date_slices(rows, table, "as_of_date", todo)
    return storage.read_slices(spark, table, "as_of_date", rows.schema, HISTORY_COLUMNS, wanted)


def backtest_as_of(spark: SparkSession, data_dir: str, as_of=None, release_root: str | None = None) -> DataFrame:
    """The overview for a past date from current facts; nothing live is written.

    With ``release_root`` the result is also published there if the gates pass.
    """
    day = as_date(as_of, dt.date(2026, 3, 15))
    if release_root is None:
        return load_model(spark, data_dir, day).overview
    publish_release(spark, data_dir, day, f"backtest{day:%Y%m%d}", release_root)
    return spark.read.parquet(os.path.join(release.current_release(spark, release_root), "user_overview"))


def state_transitions(spark: SparkSession, data_dir: str, d1=None, d2=None) -> DataFrame:
    first = as_date(d1, dt.date(2026, 3, 24))
    second = as_date(d2, DEFAULT_AS_OF)
    return an.state_transitions(range_history(spark, data_dir, [first, second], None), first, second)


def state_flow(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Transition matrix of engagement states between each two consecutive history dates of a range."""
    dates = date_range(as_date(start, dt.date(2026, 3, 1)), as_date(end, DEFAULT_AS_OF))
    return an.state_flow(range_history(spark, data_dir, dates, None))


def state_distribution(spark: SparkSession, data_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    wanted = dates or date_range(dt.date(2026, 3, 1), DEFAULT_AS_OF)
    return an.state_distribution(range_history(spark, data_dir, wanted, None))


# -- reports -------------------------------------------------------------------

def user_lookup(spark: SparkSession, data_dir: str, as_of=None, user_id: str | None = None, limit: int = 20) -> DataFrame:
    return an.user_lookup(load_model(spark, data_dir, as_of).overview, user_id, limit)


def state_by_channel(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return an.state_by_channel(load_model(spark, data_dir, as_of).overview, read_table(spark, data_dir, "channel_map"))


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_mart(spark, data_dir).raw
    return an.standardize_codes(raw.users, raw.deposits, raw.bets, read_table(spark, data_dir, "channel_map"))


def id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.id_audit(load_mart(spark, data_dir).stage_user)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.order_status_history(load_mart(spark, data_dir).stage_recharge, fx.recharge_versions())


def referral_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.referral_depth(load_mart(spark, data_dir).fact_user)


def daily_active_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_active_players(load_mart(spark, data_dir).profile)


def stake_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.stake_quantiles(load_mart(spark, data_dir).fact_bet)


# -- rebuild and publish -------------------------------------------------------

def rebuild_mart(mart: Mart, out_dir: str) -> tuple[Mart, dict[str, int]]:
    """Store staged tables, then facts from the stored staged tables, then the profile from stored facts.

    Each layer is read back before the next is built, which cuts lineage and
    keeps every layer computed once. Returns a mart over the stored tables
    and the read-back row counts.
    """
    spark = mart.raw.users.sparkSession
    counts: dict[str, int] = {}

    def store(name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = storage.write_version(df, os.path.join(out_dir, name), partition_by)
        back = spark.read.schema(df.schema).parquet(path).select(*df.columns)
        counts[name] = back.count()
        return back

    stored = StoredMart(mart.raw)
    for name in ("stage_user", "stage_recharge", "stage_withdraw", "stage_bet", "stage_bonus"):
        stored.set(name, store(name, getattr(mart, name)))
    for name in ("fact_user", "fact_recharge", "fact_withdraw", "fact_bet", "fact_bonus"):
        stored.set(name, store(name, getattr(stored, name)))
    stored.set("profile", store("user_profile_daily", stored.profile, ["biz_date"]))
    return stored, counts


class StoredMart(Mart):
    """A mart whose layers can be replaced by stored tables."""

    def set(self, name: str, df: DataFrame) -> None:
        self.__dict__[name] = df


def mart_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and store the staged tables, facts and profile; one row per table with its stored rows."""
    _, counts = rebuild_mart(load_mart(spark, data_dir), out_dir or storage.run_path(spark, "mart"))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(list(counts.items()), schema)


def publish_for(spark: SparkSession, mart: Mart, model: AsOfModel, release_root: str, release_id: str,
                loaded_at: dt.datetime, history_dir: str, include_contacts: DataFrame | None = None,
                sources: tuple[str, ...] = qa.ALL_SOURCES, check_login: bool = True, labels_stored: bool = False) -> DataFrame:
    """Gate, write, audit and switch one release of the serving tables for D.

    The labelled players are materialised once (``checkpoint`` into the shared
    checkpoint folder), so the gates and every published table read them
    instead of recomputing the chain; with ``labels_stored`` the model already reads stored ones.
    """
    if not labels_stored:
        labelled = model.labelled.checkpoint(eager=True)
        model = AsOfModel(model.fact_user, model.profile, model.settings, model.as_of)
        model.__dict__["labelled"] = labelled
    gates = gates_for(mart, model, sources, check_login).collect()
    if any(r["blocked"] for r in gates):
        failed = [r["check"] for r in gates if r["severity"] == qa.BLOCK and not r["passed"]]
        raise release.PublishBlocked(f"gates blocked release {release_id}: {failed}")
    rows = ov.snapshot_rows(model.overview, model.as_of, loaded_at).select(*HISTORY_COLUMNS)
    storage.replace_date_slice(rows, history_dir, "as_of_date", model.as_of)
    history = storage.read_slices(spark, history_dir, "as_of_date", history_schema(model.overview), HISTORY_COLUMNS)
    tables = {
        "user_overview": model.overview,
        "user_state_engine": model.engine,
        "user_profile_daily": mart.profile,
        "overview_history": history,
    }
    if include_contacts is not None:
        tables["contacts"] = include_contacts
    folder, counts = release.write_release(spark, release_root, release_id, tables, "user_overview")
    release.switch_to(spark, release_root, release_id, folder)
    schema = T.StructType([T.StructField("release_id", T.StringType()), T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(release_id, k, v) for k, v in counts.items()], schema)


def publish_release(spark: SparkSession, data_dir: str, as_of=None, release_id: str | None = None,
                    release_root: str | None = None, loaded_at: dt.datetime | None = None,
                    with_contacts: bool = False) -> DataFrame:
    """Publish the serving tables for D, on request with the contacts, as a new release if the gates pass.

    Facts are built once: the player facts and the profile are checkpointed
    before the labels, gates and release read them.
    """
    mart = StoredMart(load_mart(spark, data_dir).raw)
    mart.set("fact_user", mart.fact_user.checkpoint(eager=True))
    mart.set("profile", mart.profile.checkpoint(eager=True))
    model = AsOfModel.of(mart, load_settings(spark, data_dir), as_date(as_of))
    root = release_root or storage.run_path(spark, "releases")
    rid = release_id or f"r{model.as_of:%Y%m%d}"
    return publish_for(spark, mart, model, root, rid, loaded_at or default_loaded_at(model.as_of),
                       os.path.join(root, "overview_history"), read_table(spark, data_dir, "contacts") if with_contacts else None)
