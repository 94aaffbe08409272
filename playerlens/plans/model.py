"""The lazy model: raw exports -> staged -> facts -> profile -> features -> labels -> overview.

``Mart`` and ``AsOfModel`` hold DataFrames, not data: every property is a
lazy plan, so a job that only needs the overview reads only the columns the
overview needs, and Spark optimises the whole chain as one query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from playerlens.operators import facts as fx
from playerlens.operators import features as ft
from playerlens.operators import labels as lb
from playerlens.operators import overview as ov
from playerlens.operators import profile as pf
from playerlens.operators import staging as st
from playerlens.sources.tables import RawExports

DEFAULT_AS_OF = dt.date(2026, 3, 31)


def as_date(d: dt.date | str | None, default: dt.date = DEFAULT_AS_OF) -> dt.date:
    if d is None:
        return default
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


class Mart:
    """Staged tables, facts and the daily profile over a set of raw exports."""

    def __init__(self, raw: RawExports):
        self.raw = raw

    @cached_property
    def stage_user(self) -> DataFrame:
        return st.stage_user(self.raw.users)

    @cached_property
    def stage_recharge(self) -> DataFrame:
        return st.stage_recharge(self.raw.deposits)

    @cached_property
    def stage_withdraw(self) -> DataFrame:
        return st.stage_withdraw(self.raw.withdrawals)

    @cached_property
    def stage_bet(self) -> DataFrame:
        return st.stage_bet(self.raw.bets)

    @cached_property
    def stage_bonus(self) -> DataFrame:
        return st.stage_bonus(self.raw.bonuses, self.raw.ledger)

    @cached_property
    def fact_user(self) -> DataFrame:
        return fx.fact_user(self.stage_user)

    @cached_property
    def fact_recharge(self) -> DataFrame:
        return fx.fact_recharge(self.stage_recharge)

    @cached_property
    def fact_withdraw(self) -> DataFrame:
        return fx.fact_withdraw(self.stage_withdraw)

    @cached_property
    def fact_bet(self) -> DataFrame:
        return fx.fact_bet(self.stage_bet)

    @cached_property
    def fact_bonus(self) -> DataFrame:
        return fx.fact_bonus(self.stage_bonus)

    @cached_property
    def profile(self) -> DataFrame:
        return pf.user_profile_daily(self.fact_recharge, self.fact_withdraw, self.fact_bet, self.fact_bonus)

    def tables(self) -> dict[str, DataFrame]:
        """The eleven rebuilt tables by name."""
        return {
            "stage_user": self.stage_user, "stage_recharge": self.stage_recharge,
            "stage_withdraw": self.stage_withdraw, "stage_bet": self.stage_bet,
            "stage_bonus": self.stage_bonus, "fact_user": self.fact_user,
            "fact_recharge": self.fact_recharge, "fact_withdraw": self.fact_withdraw,
            "fact_bet": self.fact_bet, "fact_bonus": self.fact_bonus,
            "user_profile_daily": self.profile,
        }


class AsOfModel:
    """Features, labels and overview for one as-of date over given facts and profile."""

    def __init__(self, fact_user: DataFrame, profile: DataFrame, settings: ft.Settings, as_of: dt.date | str):
        self.fact_user = fact_user
        self.profile = profile
        self.settings = settings
        self.as_of = as_date(as_of)

    @classmethod
    def of(cls, mart: Mart, settings: ft.Settings, as_of: dt.date | str) -> "AsOfModel":
        return cls(mart.fact_user, mart.profile, settings, as_of)

    @cached_property
    def summary(self) -> DataFrame:
        return ft.profile_summary(self.profile, self.settings, self.as_of)

    @cached_property
    def frame(self) -> DataFrame:
        return ft.user_frame(self.fact_user, self.summary, self.settings, self.as_of)

    @cached_property
    def labelled(self) -> DataFrame:
        return lb.with_labels(self.frame, self.settings)

    @cached_property
    def engine(self) -> DataFrame:
        return lb.user_state_engine(self.labelled)

    @cached_property
    def overview(self) -> DataFrame:
        return ov.user_overview(self.labelled)


class DateRangeModel(AsOfModel):
    """Features, labels and overview for many as-of dates in one plan, from each player's running totals (``features.profile_runs``)."""

    def __init__(self, fact_user: DataFrame, profile: DataFrame, settings: ft.Settings, dates: list[dt.date]):
        super().__init__(fact_user, profile, settings, max(dates))
        self.dates = sorted(set(dates))

    @classmethod
    def of_range(cls, mart: Mart, settings: ft.Settings, dates: list[dt.date]) -> "DateRangeModel":
        return cls(mart.fact_user, mart.profile, settings, dates)

    @cached_property
    def summary(self) -> DataFrame:
        return ft.profile_runs(self.profile, self.settings, self.dates)

    @cached_property
    def frame(self) -> DataFrame:
        return ft.range_frame(self.fact_user, self.summary, self.settings, self.dates)


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every date of the closed range [start, end]."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
