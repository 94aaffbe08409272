"""Runnable reports: label accuracy, retention, churn risk, linked accounts, payment channels and load audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playerlens.operators import accounts, audits, behaviour, channels, contacts, revisions
from playerlens.plans.core import load_mart, load_model, load_settings
from playerlens.plans.model import DEFAULT_AS_OF, as_date, date_range
from playerlens.plans.ops import range_history
from playerlens.sources.tables import RawExports, read_table


def label_accuracy(spark: SparkSession, data_dir: str, dates: list[dt.date] | None = None, horizon: int = behaviour.HORIZON) -> DataFrame:
    """How well past labels foretold who bets, pays or goes silent."""
    wanted = dates or date_range(dt.date(2026, 3, 1), dt.date(2026, 3, 17))
    return behaviour.label_accuracy(range_history(spark, data_dir, wanted, None), load_mart(spark, data_dir).profile, wanted, horizon)


def cohort_retention(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Players per registration week, and the share still betting or paying in each later week."""
    mart = load_mart(spark, data_dir)
    return behaviour.cohort_retention(mart.fact_user, mart.profile, as_date(start, dt.date(2026, 1, 5)), as_date(end, dt.date(2026, 3, 29)))


def churn_risk(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every recently active player's risk of going silent in the next 14 days."""
    mart = load_mart(spark, data_dir)
    return behaviour.churn_risk(mart.fact_user, mart.profile, as_date(as_of, dt.date(2026, 3, 17)))


def multi_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that share phones or registrations, with their bonuses and deposits."""
    mart = load_mart(spark, data_dir)
    return accounts.multi_account_groups(mart.stage_user, mart.fact_bonus, mart.fact_recharge)


def pay_channel_friction(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily failure rates of the payment channels."""
    first, last = as_date(start, dt.date(2026, 3, 1)), as_date(end, DEFAULT_AS_OF)
    return channels.pay_channel_friction(load_mart(spark, data_dir).fact_recharge, load_settings(spark, data_dir), first, last)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file ledger against the raw tables, file by file."""
    return audits.load_audit(RawExports.load(spark, data_dir))


def missed_exports(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Planned exports that were loaded, covered by others, or must be fetched again."""
    return audits.missed_exports(read_table(spark, data_dir, "file_ledger"), as_date(start, dt.date(2026, 1, 1)), as_date(end, DEFAULT_AS_OF))


def outreach_list(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Players slipping away or lost who can be reached by phone, with the reasons and what they have paid."""
    return contacts.outreach_list(load_model(spark, data_dir, as_of).overview, read_table(spark, data_dir, "contacts"))


def channel_daily_report(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily business figures of each acquisition channel."""
    mart = load_mart(spark, data_dir)
    first, last = as_date(start, dt.date(2026, 1, 1)), as_date(end, DEFAULT_AS_OF)
    return channels.channel_daily_report(mart.fact_user, mart.profile, read_table(spark, data_dir, "channel_map"), first, last)


def lost_threshold_tradeoff(spark: SparkSession, data_dir: str, dates: list[dt.date] | None = None, horizon: int = behaviour.HORIZON) -> DataFrame:
    """For every choice of the two lost thresholds, how many players it flags and how many of them stay away."""
    wanted = dates or date_range(dt.date(2026, 3, 1), dt.date(2026, 3, 17))
    return behaviour.lost_threshold_tradeoff(range_history(spark, data_dir, wanted, None), load_mart(spark, data_dir).profile, load_settings(spark, data_dir), wanted, horizon)


def bonus_payback(spark: SparkSession, data_dir: str, start=None, end=None, horizon: int = 7) -> DataFrame:
    """How many claimers of each bonus type deposit afterwards, against similar players without a bonus."""
    first, last = as_date(start, dt.date(2026, 3, 1)), as_date(end, dt.date(2026, 3, 24))
    mart, day = load_mart(spark, data_dir), dt.timedelta(days=1)
    return behaviour.bonus_payback(range_history(spark, data_dir, date_range(first - day, last - day), None), mart.profile, mart.fact_bonus, first, last, horizon)


def daily_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's totals still changed as later exports came in."""
    mart = load_mart(spark, data_dir)
    return revisions.daily_total_revisions(mart.stage_recharge, mart.stage_withdraw, mart.stage_bet, mart.stage_bonus)
