"""As-of-date features over the daily profile.

All per-player quantities for one as-of date D (last activity days, the
trailing-window sums, lifetime paid deposits and day-D measures) come from a
single ``groupBy(user_id)`` over the profile with conditional sums; the
window lengths and D are literals, so Catalyst folds them into the aggregate.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.functions.clean import day_gap, from_micros, safe_ratio, to_micros
from playerlens.operators.profile import MEASURES

# Label settings: output column, stored key, fallback when the key is absent, kind.
SETTINGS: tuple[tuple[str, str, float, str], ...] = (
    ("stable_b", "stable_b_gap_threshold", 2, "double"),
    ("stable_r", "stable_r_gap_threshold", 5, "double"),
    ("lost_b", "lost_b_gap_threshold", 5, "double"),
    ("lost_r", "lost_r_gap_threshold", 10, "double"),
    ("bet_drop_th", "bet_drop_threshold", 0.6, "double"),
    ("rech_drop_th", "rech_drop_threshold", 0.6, "double"),
    ("wd_long_th", "wd_rate_long_threshold", 0.8, "double"),
    ("pay_fail_th", "pay_friction_fail_rate_threshold", 0.5, "double"),
    ("bet_s", "bet_drop_short_days", 7, "int"),
    ("bet_l", "bet_drop_long_days", 30, "int"),
    ("wd_s", "wd_short_days", 7, "int"),
    ("wd_l", "wd_long_days", 30, "int"),
    ("p_s", "p_short_days", 7, "int"),
    ("p_l", "p_long_days", 30, "int"),
    ("pf_s", "pay_friction_short_days", 1, "int"),
    ("pf_l", "pay_friction_long_days", 3, "int"),
)


def apply_threshold_updates(stored: DataFrame, updates: DataFrame | None) -> DataFrame:
    """Upsert (key, value) updates into the stored settings: an update replaces or adds its key."""
    base = stored.select("key", F.col("value").cast("double").alias("value"))
    if updates is None:
        return base
    upd = updates.select("key", F.col("value").cast("double").alias("new_value"), F.lit(True).alias("_upd"))
    return (
        base.join(upd, on="key", how="full_outer")
        .select("key", F.when(F.col("_upd"), F.col("new_value")).otherwise(F.col("value")).alias("value"))
    )


def resolve_thresholds(stored: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Exactly one row of label settings; fallbacks for absent keys, day counts rounded half to even."""
    kv = apply_threshold_updates(stored, updates)
    aggs = []
    for name, key, fallback, kind in SETTINGS:
        value = F.max(F.when(F.col("key") == key, F.col("value")))
        chosen = F.coalesce(value, F.lit(float(fallback)))
        if kind == "int":
            chosen = F.bround(chosen, 0).try_cast("int")
        aggs.append(chosen.alias(name))
    return kv.agg(*aggs)


@dataclass(frozen=True)
class Settings:
    """Resolved label settings as Python values, used as plan literals."""

    stable_b: float
    stable_r: float
    lost_b: float
    lost_r: float
    bet_drop_th: float
    rech_drop_th: float
    wd_long_th: float
    pay_fail_th: float
    bet_s: int
    bet_l: int
    wd_s: int
    wd_l: int
    p_s: int
    p_l: int
    pf_s: int
    pf_l: int

    @classmethod
    def from_frame(cls, resolved: DataFrame) -> "Settings":
        """Read the one-row settings frame (a fixed-size aggregate) into literals."""
        row = resolved.first()
        return cls(**row.asDict())

    @classmethod
    def defaults(cls) -> "Settings":
        return cls(**{n: (int(f) if k == "int" else float(f)) for n, _, f, k in SETTINGS})


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


AS_OF_COLUMN = "as_of_date"


def _in_window(d: dt.date, n: int | None) -> Column:
    """``biz_date`` inside the closed range [D-(n-1), D]; empty for n <= 0 or NULL."""
    if n is None or n <= 0:
        return F.lit(False)
    return F.col("biz_date").between(F.lit(d - dt.timedelta(days=n - 1)), F.lit(d))


def _wsum(measure: str, window: Column, money: bool) -> Column:
    if money:
        x = F.when(window, to_micros(F.col(measure))).otherwise(F.lit(0).cast("bigint"))
        return from_micros(F.sum(x))
    return F.sum(F.when(window, F.col(measure)).otherwise(F.lit(0))).cast("bigint")


# Trailing-window sums: output name, profile measure, window setting.
WINDOW_SUMS: tuple[tuple[str, str, str], ...] = (
    ("bet_cnt_s", "bet_cnt", "bet_s"),
    ("bet_amt_s", "bet_amt", "bet_s"),
    ("rech_cnt_s", "recharge_cnt_success", "bet_s"),
    ("rech_amt_s", "recharge_amt_success", "bet_s"),
    ("bet_cnt_l", "bet_cnt", "bet_l"),
    ("bet_amt_l", "bet_amt", "bet_l"),
    ("rech_cnt_l", "recharge_cnt_success", "bet_l"),
    ("rech_amt_l", "recharge_amt_success", "bet_l"),
    ("wd_amt_s", "withdraw_amt_success", "wd_s"),
    ("wd_rech_amt_s", "recharge_amt_success", "wd_s"),
    ("wd_amt_l", "withdraw_amt_success", "wd_l"),
    ("wd_rech_amt_l", "recharge_amt_success", "wd_l"),
    ("p_s_val", "profit", "p_s"),
    ("p_l_val", "profit", "p_l"),
    ("bonus_amt_l", "bonus_amt", "bet_l"),
    ("bonus_bet_amt_l", "bet_amt", "bet_l"),
    ("bonus_rech_amt_l", "recharge_amt_success", "bet_l"),
    ("pay_attempt_s", "recharge_cnt_total", "pf_s"),
    ("pay_fail_s", "recharge_cnt_fail", "pf_s"),
    ("pay_attempt_l", "recharge_cnt_total", "pf_l"),
    ("pay_fail_l", "recharge_cnt_fail", "pf_l"),
)
WINDOW_SUM_NAMES = tuple(n for n, _, _ in WINDOW_SUMS)
_MONEY = {m for m, k in MEASURES if k == "money"}

FEATURE_NAMES = (
    "bet_drop", "rech_drop", "wd_rate_short", "wd_rate_long", "bonus_rate_rech",
    "bonus_rate_bet", "p_short", "p_long", "pay_fail_rate_short", "pay_fail_rate_long",
)
PASSED_THROUGH = (
    "bet_cnt_s", "bet_cnt_l", "rech_cnt_s", "rech_cnt_l", "wd_amt_s", "wd_rech_amt_s",
    "wd_amt_l", "wd_rech_amt_l", "bonus_amt_l",
)


def profile_summary(profile: DataFrame, s: Settings, as_of: dt.date | str) -> DataFrame:
    """One row per profiled player with everything the as-of date needs.

    Columns: last activity days (<= D), the 21 window sums, lifetime paid
    deposits up to D with an attempt flag, and the fifteen day-D measures
    (NULL when the player has no row for D). One aggregate, one shuffle.
    :func:`profile_runs` gives the same for many dates.
    """
    d = _as_date(as_of)
    upto = F.col("biz_date") <= F.lit(d)
    on_d = F.col("biz_date") == F.lit(d)
    aggs = [
        F.max(F.when(upto & (F.col("bet_cnt") > 0), F.col("biz_date"))).alias("last_bet_day"),
        F.max(F.when(upto & (F.col("recharge_cnt_success") > 0), F.col("biz_date"))).alias("last_recharge_day"),
        F.max(F.when(upto & (F.col("recharge_cnt_total") > 0), F.col("biz_date"))).alias("last_recharge_attempt_day"),
        F.max(F.when(upto & (F.col("withdraw_cnt_success") > 0), F.col("biz_date"))).alias("last_withdraw_day"),
    ]
    for name, measure, window in WINDOW_SUMS:
        aggs.append(_wsum(measure, _in_window(d, getattr(s, window)), measure in _MONEY).alias(name))
    aggs += [
        (F.sum(F.when(upto, F.col("recharge_cnt_total")).otherwise(F.lit(0))) > 0).alias("has_attempt"),
        _wsum("recharge_cnt_success", upto, False).alias("total_recharge_count"),
        _wsum("recharge_amt_success", upto, True).alias("total_recharge_amount"),
    ]
    for name, _ in MEASURES:
        aggs.append(F.max(F.when(on_d, F.col(name))).alias(f"day_{name}"))
    return profile.groupBy("user_id").agg(*aggs)


def _windows(s: Settings) -> list[int]:
    """The distinct lengths of the trailing windows in days."""
    return sorted({n for _, _, w in WINDOW_SUMS if (n := getattr(s, w)) and n > 0})


def profile_runs(profile: DataFrame, s: Settings, dates: list[dt.date]) -> DataFrame:
    """The summaries of :func:`profile_summary` for many as-of dates, from running totals.

    A profile row enters every window on its own day and leaves a window of n days
    n days later. The totals of what enters less what leaves, run up to an as-of date,
    are that date's window sums. So a row counts once for each window length and not
    once for each date, and work grows with the rows and dates, not with their product.

    One row for each player and run of dates between two changes: ``run`` lists the
    as-of dates, ``changed`` is the first of them, the only one for which the day
    measures hold. Every player of the profile has all dates, as undated and later rows
    also make a player known.
    """
    wanted = sorted(set(dates))
    first, last = wanted[0], wanted[-1]
    # For each calendar day the place of the first as-of date on or after it.
    places, place = [], 0
    for day in range((last - first).days + 1):
        place += wanted[place] < first + dt.timedelta(days=day)
        places.append(place)
    day = F.col("biz_date")
    at = lambda d: F.when(d.isNotNull(), F.get(F.array(*map(F.lit, places)), F.greatest(F.datediff(d, F.lit(first)), F.lit(0))))
    event = lambda where, leaves: F.struct(where.alias("at"), F.lit(leaves).alias("leaves"))
    # 0 enters, n leaves the windows of n days, and -1 only makes the player known.
    events = F.filter(F.array(event(F.lit(0), -1), event(at(day), 0), *[event(at(F.date_add(day, n)), n) for n in _windows(s)]),
                      lambda e: e["at"].isNotNull() & ((e["leaves"] <= 0) | (F.date_add(day, e["leaves"]) > F.lit(first))))
    rows = profile.select("*", F.explode(events).alias("event")).select("*", "event.*")
    enters = F.col("leaves") == 0

    def total(measure: str, n: int | None) -> Column:
        """What enters less what leaves the windows of ``n`` days; without ``n`` nothing leaves."""
        x = to_micros(F.col(measure)) if measure in _MONEY else F.col(measure)
        if n is None:
            return F.sum(F.when(enters, x).otherwise(0))
        return F.sum(F.when(enters & (F.date_add(day, n) > F.lit(first)), x).when(F.col("leaves") == n, -x).otherwise(0))

    sums = {name: (measure, max(getattr(s, window) or 0, 0)) for name, measure, window in WINDOW_SUMS}
    sums |= {"attempts": ("recharge_cnt_total", None), "total_recharge_count": ("recharge_cnt_success", None), "total_recharge_amount": ("recharge_amt_success", None)}
    lasts = {"last_bet_day": "bet_cnt", "last_recharge_day": "recharge_cnt_success", "last_recharge_attempt_day": "recharge_cnt_total", "last_withdraw_day": "withdraw_cnt_success"}
    changes = rows.groupBy("user_id", "at").agg(
        *[(F.lit(0) if n == 0 else total(measure, n)).alias(name) for name, (measure, n) in sums.items()],
        *[F.max(F.when(enters & (F.col(measure) > 0), day)).alias(name) for name, measure in lasts.items()],
        *[F.max(F.when(enters & (day == F.get(F.array(*map(F.lit, wanted)), "at")), F.col(name))).alias(f"day_{name}") for name, _ in MEASURES])
    order = Window.partitionBy("user_id").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = F.slice(F.array(*map(F.lit, wanted)), F.col("at") + 1, F.coalesce(F.lead("at").over(order), F.lit(len(wanted))) - F.col("at"))
    running = {name: F.sum(name).over(so_far) for name in sums}
    return changes.select(
        "user_id", run.alias("run"), F.get(F.array(*map(F.lit, wanted)), "at").alias("changed"),
        *[F.max(name).over(so_far).alias(name) for name in lasts],
        *[(from_micros(value) if sums[name][0] in _MONEY else value.cast("bigint")).alias(name) for name, value in running.items() if name != "attempts"],
        (running["attempts"] > 0).alias("has_attempt"), *[f"day_{name}" for name, _ in MEASURES])


def feature_columns(s: Settings) -> list[Column]:
    """The ten behaviour features as expressions over the window sums."""
    def decay(short_sum: str, long_sum: str) -> Column:
        if not s.bet_s or not s.bet_l:
            return F.lit(None).cast("double")
        return safe_ratio(
            F.col(short_sum).cast("double") / F.lit(float(s.bet_s)),
            F.col(long_sum).cast("double") / F.lit(float(s.bet_l)),
        )

    return [
        decay("bet_amt_s", "bet_amt_l").alias("bet_drop"),
        decay("rech_amt_s", "rech_amt_l").alias("rech_drop"),
        safe_ratio("wd_amt_s", "wd_rech_amt_s").alias("wd_rate_short"),
        safe_ratio("wd_amt_l", "wd_rech_amt_l").alias("wd_rate_long"),
        safe_ratio("bonus_amt_l", "bonus_rech_amt_l").alias("bonus_rate_rech"),
        safe_ratio("bonus_amt_l", "bonus_bet_amt_l").alias("bonus_rate_bet"),
        F.col("p_s_val").alias("p_short"),
        F.col("p_l_val").alias("p_long"),
        safe_ratio("pay_fail_s", "pay_attempt_s").alias("pay_fail_rate_short"),
        safe_ratio("pay_fail_l", "pay_attempt_l").alias("pay_fail_rate_long"),
    ]


def window_metrics(summary: DataFrame, s: Settings) -> DataFrame:
    """The ten behaviour features from the window sums; ratios NULL on a zero denominator."""
    return summary.select("user_id", *feature_columns(s), *PASSED_THROUGH)


def trailing_window_sums(profile: DataFrame, s: Settings, as_of: dt.date | str) -> DataFrame:
    """Per profiled player, the 21 trailing-window sums ending at D."""
    return profile_summary(profile, s, as_of).select("user_id", *WINDOW_SUM_NAMES)


def user_window_metrics(profile: DataFrame, s: Settings, as_of: dt.date | str) -> DataFrame:
    """Per profiled player, the ten features at D plus nine passed-through sums."""
    return window_metrics(profile_summary(profile, s, as_of), s)


def user_cumulative(profile: DataFrame, s: Settings, as_of: dt.date | str) -> DataFrame:
    """Lifetime paid deposits up to D for every player with a dated attempt by D."""
    return (
        profile_summary(profile, s, as_of)
        .where("has_attempt")
        .select("user_id", "total_recharge_count", "total_recharge_amount")
    )


_DAYS = ("last_bet_day", "last_recharge_day", "last_recharge_attempt_day", "last_withdraw_day")
_DAY_MEASURES = tuple(f"day_{m}" for m, _ in MEASURES)


def _known(summary: DataFrame, s: Settings, *more: str) -> DataFrame:
    """What a player's frame takes from the summary."""
    return summary.select(
        "user_id", *more, *_DAYS, *_DAY_MEASURES,
        F.when(F.col("has_attempt"), F.col("total_recharge_count")).alias("cum_recharge_count"),
        F.when(F.col("has_attempt"), F.col("total_recharge_amount")).alias("cum_recharge_amount"),
        *feature_columns(s))


def _frame(joined: DataFrame, attributes: list[str], d: Column, day_measures: list[Column]) -> DataFrame:
    reg_gap = day_gap(F.to_date("register_time"), d)
    total_amt = F.coalesce(F.col("cum_recharge_amount"), F.lit(0.0))
    return joined.select(
        *attributes, d.alias(AS_OF_COLUMN), *_DAYS, *day_measures, "cum_recharge_count", "cum_recharge_amount",
        day_gap("last_bet_day", d).alias("b_gap"),
        day_gap("last_recharge_day", d).alias("r_gap"),
        reg_gap.alias("reg_gap"),
        F.coalesce(F.col("cum_recharge_count"), F.lit(0).cast("bigint")).alias("total_recharge_count"),
        total_amt.alias("total_recharge_amount"),
        (total_amt / F.greatest(F.coalesce(reg_gap, F.lit(0)) + 1, F.lit(1)).cast("double")).alias("avg_recharge_per_day"),
        *FEATURE_NAMES)


def user_frame(fact_user: DataFrame, summary: DataFrame, s: Settings, as_of: dt.date | str) -> DataFrame:
    """Known players joined to their profile summary and features: the label inputs and more.

    The left join keeps every known player, and players seen only in activity
    are dropped. ``cum_recharge_*`` are the lifetime figures as reported (NULL
    without a dated attempt), ``total_recharge_*`` the ones the labels read (0 then).
    """
    joined = fact_user.join(_known(summary, s), "user_id", "left")
    return _frame(joined, fact_user.columns, F.lit(_as_date(as_of)), [F.col(m) for m in _DAY_MEASURES])


def range_frame(fact_user: DataFrame, runs: DataFrame, s: Settings, dates: list[dt.date]) -> DataFrame:
    """:func:`user_frame` for every as-of date, from :func:`profile_runs`. Rows are repeated per date after the join, so no date's rows are shuffled."""
    joined = fact_user.join(_known(runs, s, "run", "changed"), "user_id", "left")
    everyone = F.array(*map(F.lit, sorted(set(dates))))
    dated = joined.withColumn(AS_OF_COLUMN, F.explode(F.coalesce("run", everyone)))
    on_day = F.col(AS_OF_COLUMN) == F.col("changed")
    return _frame(dated, fact_user.columns, F.col(AS_OF_COLUMN), [F.when(on_day, F.col(m)).alias(m) for m in _DAY_MEASURES])


def user_last_activity(frame: DataFrame) -> DataFrame:
    """Per known player, the last days up to D of a bet, paid deposit, deposit attempt, paid withdrawal."""
    return frame.select(
        "user_id", "as_of_date", "last_bet_day", "last_recharge_day",
        "last_recharge_attempt_day", "last_withdraw_day",
    )


def label_inputs(frame: DataFrame) -> DataFrame:
    """Per known player, the gaps, lifetime deposits and features the labels read."""
    return frame.select(
        "user_id", "as_of_date", "last_bet_day", "last_recharge_day", "last_withdraw_day",
        "b_gap", "r_gap", "reg_gap", "total_recharge_count", "total_recharge_amount",
        "avg_recharge_per_day", *FEATURE_NAMES,
    )
