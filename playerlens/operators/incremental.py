"""Folding new export rows into current facts and the affected profile rows.

Picking the latest version per key is a ``max`` over an ordering, which is
associative: the winner over (stored winners + new versions) equals the
winner over all versions ever loaded. So a batch of corrections is folded by
staging only the new rows, taking ``latest_by_key`` over the stored winners
of the touched keys plus those rows, and recomputing only the profile rows of
days that the old or the new winner of a touched key lands on. A
record that moves between days (a withdrawal gaining its finish date)
changes both its old and its new day, and a day that loses its last record
disappears. Corrections are accepted however old their business date is;
there is no watermark.

The player table keeps each player's winning version with its own login time
plus the greatest login seen, so later folds still order versions correctly.
Bonus claims have no key: when a load date's bonus files change, the
authoritative file of that date is chosen again and the date's claims are
replaced as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.clean import not_blank
from playerlens.operators import facts as fx
from playerlens.operators import profile as pf
from playerlens.operators import staging as st
from playerlens.sources.tables import RawExports

PAIR = ["user_id", "biz_date"]
MAX_LOGIN = "_max_login"


def user_order() -> list[Column]:
    return [F.coalesce("last_login_time", "register_time"), F.col("ingested_at"), F.col("file_hash")]


@dataclass
class FactSet:
    """Current facts: player winners (with the greatest login), deposits, withdrawals, bets, bonus claims."""

    users: DataFrame
    recharge: DataFrame
    withdraw: DataFrame
    bet: DataFrame
    bonus: DataFrame

    def fact_user(self) -> DataFrame:
        """Player facts: the winner's attributes with the greatest login."""
        cols = [c for c in self.users.columns if c != MAX_LOGIN]
        return self.users.select(*[F.col(MAX_LOGIN).alias(c) if c == "last_login_time" else F.col(c) for c in cols])


def user_winners(stg_user: DataFrame) -> DataFrame:
    """Winning version per player (own login kept) plus the greatest login over all versions."""
    return fx.latest_by_key(stg_user, ["user_id"], user_order(), extra_aggs={MAX_LOGIN: F.max("last_login_time")})


#: What the profile and later folds read of the dated facts: keys, days, version order and figures.
PROFILE_COLUMNS = {
    "recharge": ["order_id", *PAIR, "pay_time", "created_time", "ingested_at", "file_hash", "status_raw", "pay_amt_raw"],
    "withdraw": ["withdraw_id", *PAIR, "finish_time", "submit_time", "apply_time", "ingested_at", "file_hash", "status_raw", "withdraw_amt_raw"],
    "bet": ["bet_id", *PAIR, "ingested_at", "file_hash", "bet_amt_raw", "payout_amt_raw", "profit_amt_raw"],
    "bonus": ["dt", *PAIR, "bonus_amt_raw"],
}


def build(raw: RawExports, columns: dict[str, list[str]] | None = None) -> FactSet:
    """Facts from scratch over a set of raw exports; with ``columns`` only those of the named facts, which folds then keep."""
    kept = lambda name, staged: staged.select(*columns[name]) if columns and name in columns else staged
    return FactSet(
        users=user_winners(st.stage_user(raw.users)),
        recharge=fx.fact_recharge(kept("recharge", st.stage_recharge(raw.deposits))),
        withdraw=fx.fact_withdraw(kept("withdraw", st.stage_withdraw(raw.withdrawals))),
        bet=fx.fact_bet_by_day(kept("bet", st.stage_bet(raw.bets))),
        bonus=fx.fact_bonus(kept("bonus", st.stage_bonus(raw.bonuses, raw.ledger))),
    )


def _fold_keyed(old: DataFrame, new_rows: DataFrame, keys: list[str], order: list[Column]) -> tuple[DataFrame, DataFrame]:
    """(new winners of touched keys, touched keys). Untouched winners are not re-read."""
    touched = new_rows.select(*keys).distinct()
    old_touched = old.join(touched, _null_safe(old, touched, keys), "left_semi")
    winners = fx.latest_by_key(old_touched.unionByName(new_rows.select(*old.columns)), keys, order)
    return winners, touched


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _replace(old: DataFrame, winners: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    kept = old.join(touched, _null_safe(old, touched, keys), "left_anti")
    return kept.unionByName(winners.select(*old.columns))


def _pairs(df: DataFrame) -> DataFrame:
    return df.select(*PAIR)


ALL_SOURCES = ("users", "recharge", "withdraw", "bet", "bonus")


def fold(old: FactSet, delta: RawExports, all_bonus_raw: DataFrame, ledger: DataFrame,
         sources: tuple[str, ...] = ALL_SOURCES) -> tuple[FactSet, DataFrame]:
    """Fold the raw rows of ``delta`` into ``old``.

    ``all_bonus_raw`` holds every raw bonus row loaded so far (delta included)
    and ``ledger`` the full file ledger; both are read only for the load dates
    whose bonus files changed. ``sources`` names the fact tables the delta can
    touch; the others are passed through unchanged. Returns the new facts and
    the distinct (user_id, biz_date) pairs whose profile rows must be recomputed.
    """
    affected = [old.recharge.limit(0).select(*PAIR)]
    users, recharge, withdraw, bet, bonus = old.users, old.recharge, old.withdraw, old.bet, old.bonus

    if "users" in sources:
        users = _fold_users(old.users, delta.users)
    if "recharge" in sources:
        sr = st.stage_recharge(delta.deposits).where(not_blank("order_id"))
        r_win, r_touched = _fold_keyed(old.recharge, sr, ["order_id"], fx.recharge_versions())
        affected += [_pairs(old.recharge.join(r_touched, "order_id", "left_semi")), _pairs(r_win)]
        recharge = _replace(old.recharge, r_win, r_touched, ["order_id"])
    if "withdraw" in sources:
        sw = st.stage_withdraw(delta.withdrawals).where(not_blank("withdraw_id"))
        w_win, w_touched = _fold_keyed(old.withdraw, sw, ["withdraw_id"], fx.withdraw_versions())
        affected += [_pairs(old.withdraw.join(w_touched, "withdraw_id", "left_semi")), _pairs(w_win)]
        withdraw = _replace(old.withdraw, w_win, w_touched, ["withdraw_id"])
    if "bet" in sources:
        # Player and day belong to a bet's key, so a bet never leaves its day: only the days of new bets are read and dealt out, once.
        sb = st.stage_bet(delta.bets).where(not_blank("bet_id"))
        affected += [_pairs(sb)]
        bet = fx.fact_bet_by_day(old.bet.unionByName(sb.select(*old.bet.columns)))
    if "bonus" in sources:
        days = delta.bonuses.select("dt").unionByName(
            delta.ledger.where(F.col("source") == "bonus").select("dt")).distinct()
        bonus_new = st.stage_bonus(all_bonus_raw.join(days, "dt", "left_semi"), ledger.join(days, "dt", "left_semi"))
        affected += [_pairs(old.bonus.join(days, "dt", "left_semi")), _pairs(bonus_new)]
        bonus = old.bonus.join(days, "dt", "left_anti").unionByName(bonus_new.select(*old.bonus.columns))

    pairs = affected[0]
    for p in affected[1:]:
        pairs = pairs.unionByName(p)
    return FactSet(users, recharge, withdraw, bet, bonus), pairs.distinct()


def _fold_users(old_users: DataFrame, delta_users: DataFrame) -> DataFrame:
    """New player winners: the touched players' stored winner and new versions, greatest login kept."""
    su = st.stage_user(delta_users)
    u_new = user_winners(su)
    u_touched = su.select("user_id").distinct()
    u_old = old_users.join(u_touched, "user_id", "left_semi")
    merged = u_old.drop(MAX_LOGIN).unionByName(u_new.drop(MAX_LOGIN))
    u_win = fx.latest_by_key(merged, ["user_id"], [*user_order(), *map(F.col, merged.columns)])
    logins = u_old.select("user_id", MAX_LOGIN).unionByName(u_new.select("user_id", MAX_LOGIN)).groupBy("user_id").agg(
        F.max(MAX_LOGIN).alias(MAX_LOGIN))
    return _replace(old_users, u_win.join(logins, "user_id"), u_touched, ["user_id"])


def profile_for(facts: FactSet) -> DataFrame:
    """The daily profile over ``facts``."""
    return pf.user_profile_daily(facts.recharge, facts.withdraw, facts.bet, facts.bonus)


def refresh_profile(facts: FactSet, days: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The profile of the days that a batch touched, where ``days`` keeps a table's rows of those days.

    A touched day is written whole in any case. Its other rows are computed anew as well: each input task sums them up before anything
    moves, while joining every bet of the day with the touched players would move every bet.
    """
    dated = {name: days(getattr(facts, name)) for name in ALL_SOURCES if name != "users"}
    return profile_for(FactSet(users=facts.users, **dated))


def profile_changes(old_profile: DataFrame, new_profile: DataFrame, pairs: DataFrame) -> DataFrame:
    """(user_id, biz_date, change) for pairs whose profile row was added, removed or changed."""
    o = old_profile.join(pairs, _null_safe(old_profile, pairs, PAIR), "left_semi")
    n = new_profile.join(pairs, _null_safe(new_profile, pairs, PAIR), "left_semi")
    measures = list(pf.MEASURE_NAMES)
    oo = o.select(F.col("user_id").alias("o_user"), F.col("biz_date").alias("o_date"),
                  F.struct(*measures).alias("o_m"))
    nn = n.select(F.col("user_id").alias("n_user"), F.col("biz_date").alias("n_date"),
                  F.struct(*measures).alias("n_m"))
    j = oo.join(nn, (oo["o_user"] == nn["n_user"]) & oo["o_date"].eqNullSafe(nn["n_date"]), "full_outer")
    change = (
        F.when(F.col("o_user").isNull(), "added")
        .when(F.col("n_user").isNull(), "removed")
        .when(~F.col("o_m").eqNullSafe(F.col("n_m")), "changed")
    )
    return j.select(
        F.coalesce("n_user", "o_user").alias("user_id"),
        F.when(F.col("n_user").isNull(), F.col("o_date")).otherwise(F.col("n_date")).alias("biz_date"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())
