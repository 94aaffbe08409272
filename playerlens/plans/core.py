"""Runnable jobs over a table folder: staging, facts, profile, features, labels, overview.

Every job takes ``(spark, data_dir, ...)``: ``data_dir`` holds the raw export
tables, the file ledger and the settings as ``<table>.parquet``. Dates default
to the usual reporting date of the exports and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.operators import facts as fx
from playerlens.operators import features as ft
from playerlens.operators import labels as lb
from playerlens.operators import profile as pf
from playerlens.operators import staging as st
from playerlens.plans.model import AsOfModel, Mart, as_date
from playerlens.sources import storage
from playerlens.sources.tables import RawExports, read_table


def load_mart(spark: SparkSession, data_dir: str) -> Mart:
    return Mart(RawExports.load(spark, data_dir))


def load_settings(spark: SparkSession, data_dir: str, updates: DataFrame | None = None) -> ft.Settings:
    return ft.Settings.from_frame(ft.resolve_thresholds(read_table(spark, data_dir, "thresholds"), updates))


def load_model(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> AsOfModel:
    return AsOfModel.of(load_mart(spark, data_dir), load_settings(spark, data_dir), as_date(as_of))


# -- staging -----------------------------------------------------------------

def stage_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir).stage_user


def stage_recharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir).stage_recharge


def stage_bet(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir).stage_bet


def stage_withdraw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir).stage_withdraw


def stage_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir).stage_bonus


def authoritative_bonus_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.authoritative_bonus_file(read_table(spark, data_dir, "file_ledger"))


# -- facts -------------------------------------------------------------------

def fact_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir).fact_user


def fact_recharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir).fact_recharge


def fact_bet(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir).fact_bet


def fact_withdraw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir).fact_withdraw


def fact_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir).fact_bonus


def user_login_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.user_login_latest(load_mart(spark, data_dir).stage_user)


# -- daily rollups and profile -----------------------------------------------

def activity_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_mart(spark, data_dir)
    return pf.activity_spine(m.fact_recharge, m.fact_withdraw, m.fact_bet, m.fact_bonus)


def recharge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.recharge_daily(load_mart(spark, data_dir).fact_recharge)


def withdraw_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.withdraw_daily(load_mart(spark, data_dir).fact_withdraw)


def bet_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.bet_daily(load_mart(spark, data_dir).fact_bet)


def bonus_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.bonus_daily(load_mart(spark, data_dir).fact_bonus)


def user_profile_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the daily profile, store it partitioned by ``biz_date`` and return the stored table."""
    path = out_dir or storage.run_path(spark, "user_profile_daily")
    profile = load_mart(spark, data_dir).profile
    return storage.write_profile(profile, path)


# -- settings and features ---------------------------------------------------

def resolve_thresholds(spark: SparkSession, data_dir: str, updates: DataFrame | None = None) -> DataFrame:
    return ft.resolve_thresholds(read_table(spark, data_dir, "thresholds"), updates)


def user_last_activity(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return ft.user_last_activity(load_model(spark, data_dir, as_of).frame)


def trailing_window_sums(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    m = load_model(spark, data_dir, as_of)
    return m.summary.select("user_id", *ft.WINDOW_SUM_NAMES)


def user_window_metrics(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    m = load_model(spark, data_dir, as_of)
    return ft.window_metrics(m.summary, m.settings)


def user_cumulative(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Deposits per player up to D. The other facts are left out of the profile, so only deposit orders are read."""
    mart = load_mart(spark, data_dir)
    others = (fact.where("false") for fact in (mart.fact_withdraw, mart.fact_bet, mart.fact_bonus))
    profile = pf.user_profile_daily(mart.fact_recharge, *others)
    m = AsOfModel(mart.fact_user, profile, load_settings(spark, data_dir), as_date(as_of))
    return m.summary.where("has_attempt").select("user_id", "total_recharge_count", "total_recharge_amount")


def label_inputs(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return ft.label_inputs(load_model(spark, data_dir, as_of).frame)


# -- labels and overview -----------------------------------------------------

def _label(name: str):
    def job(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
        return load_model(spark, data_dir, as_of).labelled.select("user_id", name)

    job.__name__ = f"label_{name}"
    job.__doc__ = f"Per known player, the ``{name}`` label at D."
    return job


label_state = _label("state_4")
label_lifecycle = _label("lifecycle_tag")
label_sub_state = _label("sub_state")
label_decay = _label("reason_code")
label_funding = _label("funding_type")
label_pay_friction = _label("pay_friction_tag")
label_profit = _label("profit_reason_tag")


def user_state_engine(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Compute all labels for D, store the label table for D and return it as stored."""
    m = load_model(spark, data_dir, as_of)
    path = out_dir or storage.run_path(spark, "user_state_engine")
    return storage.replace_date_slice(m.engine, path, "as_of_date", m.as_of)


def user_overview(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return load_model(spark, data_dir, as_of).overview
