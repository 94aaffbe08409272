"""What players did after a date: label accuracy, cohort retention and churn risk.

All three read the daily profile, where one row is one player and day. A
player's active days inside a report's range fit in one small array, so later
and earlier activity is looked up in that array instead of joined per date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.clean import from_micros, to_micros
from playerlens.operators.features import Settings

LABELS = ("state_4", "lifecycle_tag", "sub_state", "reason_code", "funding_type", "pay_friction_tag", "profit_reason_tag")

#: Days without a bet or paid deposit that make a player silent, and days of activity that a forecast looks back on.
HORIZON, LOOK_BACK = 14, 28
#: How many days before the scoring date the examples end that a forecast learns from; all their outcomes are known by then.
EXAMPLE_AGES = (14, 21, 28, 35)


def _active(profile: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Profile rows from ``first`` to ``last`` with a bet or a paid deposit."""
    return profile.where(F.col("biz_date").between(F.lit(first), F.lit(last)) & ((F.col("bet_cnt") > 0) | (F.col("recharge_cnt_success") > 0)))


def with_outcomes(history: DataFrame, profile: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """History rows with ``bet`` and ``paid``: whether the player did so in the ``horizon`` days after the date."""
    after = _active(profile, min(dates) + dt.timedelta(days=1), max(dates) + dt.timedelta(days=horizon)).groupBy("user_id").agg(
        F.collect_set(F.when(F.col("bet_cnt") > 0, F.col("biz_date"))).alias("bet_days"),
        F.collect_set(F.when(F.col("recharge_cnt_success") > 0, F.col("biz_date"))).alias("pay_days"))
    soon = lambda days: F.coalesce(F.exists(days, lambda d: (d > F.col("as_of_date")) & (d <= F.date_add("as_of_date", horizon))), F.lit(False))
    return history.join(after, "user_id", "left").withColumns({"bet": soon("bet_days"), "paid": soon("pay_days")}).drop("bet_days", "pay_days")


def label_accuracy(history: DataFrame, profile: DataFrame, dates: list[dt.date], horizon: int = HORIZON) -> DataFrame:
    """Per history date and label value: players, and how many bet, paid or did neither in the next ``horizon`` days."""
    labels = F.array(*[F.struct(F.lit(name).alias("label"), F.col(name).alias("value")) for name in LABELS])
    rows = with_outcomes(history.select("user_id", "as_of_date", labels.alias("labels")), profile, dates, horizon).select("as_of_date", "bet", "paid", F.inline("labels"))
    silent = F.count_if(~F.col("bet") & ~F.col("paid"))
    return rows.groupBy("as_of_date", "label", "value").agg(
        F.count("*").alias("players"), F.count_if("bet").alias("bettors_after"), F.count_if("paid").alias("payers_after"),
        silent.alias("silent_after"), (silent / F.count("*")).alias("silent_share"))


def lost_threshold_tradeoff(history: DataFrame, profile: DataFrame, settings: Settings, dates: list[dt.date], horizon: int = HORIZON, most: int = 60) -> DataFrame:
    """For each pair of lost thresholds from 1 to ``most`` days: players it flags, how many of them went silent, precision and recall.

    Players are first counted by their two gaps. A pair flags all with gaps at
    least as long, which running sums over the grid of gaps add up.
    """
    cases = with_outcomes(history.where("b_gap is not null and r_gap is not null").select("user_id", "as_of_date", "b_gap", "r_gap"), profile, dates, horizon)
    healthy = (F.col("b_gap") < settings.stable_b) & (F.col("r_gap") < settings.stable_r)
    silent = ~F.col("bet") & ~F.col("paid")
    gap = lambda name: F.greatest(F.lit(0), F.least(F.lit(most), F.col(name))).cast("int")
    cells = cases.groupBy(gap("b_gap").alias("lost_b"), gap("r_gap").alias("lost_r")).agg(
        F.count_if(~healthy).alias("flagged"), F.count_if(~healthy & silent).alias("silent"), F.count_if(silent).alias("all_silent"))
    side = most + 1
    grid = cells.sparkSession.range(side * side).select(F.floor(F.col("id") / side).cast("int").alias("lost_b"), (F.col("id") % side).cast("int").alias("lost_r"))
    filled = grid.join(cells, ["lost_b", "lost_r"], "left").fillna(0)
    total = F.sum("all_silent").over(Window.partitionBy())
    filled = filled.withColumn("all_silent", total)
    for fixed, longer in (("lost_r", "lost_b"), ("lost_b", "lost_r")):
        above = Window.partitionBy(fixed).orderBy(F.desc(longer))
        filled = filled.withColumns({name: F.sum(name).over(above) for name in ("flagged", "silent")})
    return filled.where("lost_b > 0 and lost_r > 0").select(
        "lost_b", "lost_r", "flagged", "silent", F.try_divide("silent", "flagged").alias("precision"), F.try_divide("silent", "all_silent").alias("recall"))


def bonus_payback(history: DataFrame, profile: DataFrame, fact_bonus: DataFrame, first: dt.date, last: dt.date, horizon: int = 7) -> DataFrame:
    """Per bonus type: how many of its claimers deposit in the ``horizon`` days after a claim, against players in the same state who claimed nothing that day.

    ``history`` holds the days before [first, last], so states are those before the claim.
    """
    amount = F.sum(to_micros(F.coalesce("bonus_amt_raw", F.lit(0.0))))
    claims = (fact_bonus.where(F.col("biz_date").between(F.lit(first), F.lit(last))).groupBy("user_id", "biz_date", "bonus_type").agg(amount.alias("amount"))
              .groupBy("user_id", F.col("biz_date").alias("day")).agg(F.collect_list(F.struct("bonus_type", "amount")).alias("claims")))
    dated = history.select("user_id", F.date_add("as_of_date", 1).alias("as_of_date"), "state_4")
    outcomes = with_outcomes(dated, profile, [first, last], horizon).select("user_id", F.col("as_of_date").alias("day"), "state_4", F.col("paid").cast("int").alias("paid"))
    cases = outcomes.join(claims, ["user_id", "day"], "left")
    peers = cases.where("claims is null").groupBy("day", "state_4").agg(F.avg("paid").alias("peer_share"))
    claimed = cases.where("claims is not null").join(peers, ["day", "state_4"]).select("paid", "peer_share", F.inline("claims"))
    return claimed.groupBy("bonus_type").agg(F.count("*").alias("claims"), from_micros(F.sum("amount")).alias("bonus_amt"),
                                             F.avg("paid").alias("paid_share"), F.avg("peer_share").alias("peer_share"))


def _monday(day: Column) -> Column:
    return F.trunc(day, "week")


def cohort_retention(fact_user: DataFrame, profile: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per registration week and whole week of [first, last] since then: the cohort's size and who bet, paid or did either.

    A player counts from the registration date on. Weeks without activity have their row too.
    """
    players = fact_user.select("user_id", F.to_date("register_time").alias("registered")).where(F.col("registered") <= F.lit(last))
    players = players.withColumn("cohort_week", _monday(F.col("registered")))
    start = first + dt.timedelta(days=-first.weekday() % 7)
    weeks = [start + dt.timedelta(days=k) for k in range(0, (last - start).days - 5, 7)]
    week_list = F.array(*[F.lit(w) for w in weeks]).cast("array<date>")
    sizes = players.groupBy("cohort_week").agg(F.count("*").alias("players"))
    grid = sizes.select("cohort_week", "players", F.explode(F.filter(week_list, lambda w: w >= F.col("cohort_week"))).alias("week"))

    days = _active(profile, first, last).join(players, "user_id").where("biz_date >= registered")
    per_player = days.groupBy("cohort_week", _monday(F.col("biz_date")).alias("week"), "user_id").agg(
        F.max(F.col("bet_cnt") > 0).alias("bet"), F.max(F.col("recharge_cnt_success") > 0).alias("paid"))
    counts = per_player.groupBy("cohort_week", "week").agg(
        F.count_if("bet").alias("bettors"), F.count_if("paid").alias("payers"), F.count("*").alias("active"))
    none = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    return grid.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "players",
        none("bettors").alias("bettors"), none("payers").alias("payers"), none("active").alias("active"),
        (none("active") / F.col("players")).alias("retention"))


CHURN_FEATURES = ("gap", "log_gap", "days_7", "days_14", "days_28", "share", "overdue", "pay_days", "log_bets_7", "log_bets", "log_tenure")


def _churn_examples(players: DataFrame, age: Column) -> DataFrame:
    """One row per player and ``age``: the features known ``age`` days before the scoring date, and whether silence followed.

    ``players`` has ``tenure`` (days registered at the scoring date) and ``days``
    (``ago``, ``bets``, ``paid`` of each active day). Only players registered and
    lately active at that age are kept.
    """
    rows = players.withColumn("age", F.explode(age)).withColumn(
        "seen", F.filter("days", lambda d: (d["ago"] >= F.col("age")) & (d["ago"] < F.col("age") + LOOK_BACK)))
    rows = rows.where((F.size("seen") > 0) & (F.col("tenure") >= F.col("age")))
    within = lambda n: F.filter("seen", lambda d: d["ago"] < F.col("age") + n)
    bets = lambda days: F.log1p(F.aggregate(days, F.lit(0.0), lambda total, d: total + d["bets"]))
    gap = F.array_min(F.transform("seen", lambda d: d["ago"])) - F.col("age")
    share = F.size("seen") / F.least(F.lit(LOOK_BACK), F.col("tenure") - F.col("age") + 1)
    values = {
        "gap": gap, "log_gap": F.log1p(gap), "days_7": F.size(within(7)), "days_14": F.size(within(14)), "days_28": F.size("seen"),
        "share": share, "overdue": gap * share, "pay_days": F.size(F.filter("seen", lambda d: d["paid"])),
        "log_bets_7": bets(within(7)), "log_bets": bets(F.col("seen")), "log_tenure": F.log1p(F.col("tenure") - F.col("age")),
    }
    later = F.exists("days", lambda d: (d["ago"] < F.col("age")) & (d["ago"] >= F.col("age") - HORIZON))
    return rows.select("user_id", "age", (~later).cast("double").alias("silent"), *[values[name].cast("double").alias(name) for name in CHURN_FEATURES])


def churn_risk(fact_user: DataFrame, profile: DataFrame, as_of: dt.date) -> DataFrame:
    """Chance that each player active in the last 28 days will neither bet nor pay in the next 14.

    A logistic regression learns it from what the same players did up to
    ``as_of``: their activity at four earlier dates, and whether 14 silent days
    followed. Nothing dated after ``as_of`` is read.
    """
    known = fact_user.select("user_id", F.datediff(F.lit(as_of), F.to_date("register_time")).alias("tenure")).where("tenure >= 0")
    day = F.struct(F.datediff(F.lit(as_of), "biz_date").alias("ago"), F.col("bet_cnt").cast("double").alias("bets"), (F.col("recharge_cnt_success") > 0).alias("paid"))
    first = as_of - dt.timedelta(days=max(EXAMPLE_AGES) + LOOK_BACK)
    days = _active(profile, first, as_of).groupBy("user_id").agg(F.array_sort(F.collect_list(day)).alias("days"))
    players = known.join(days, "user_id").checkpoint()

    examples = _churn_examples(players, F.array(*[F.lit(a) for a in EXAMPLE_AGES])).drop("user_id", "age").withColumn("weight", F.lit(1.0))
    # One light example of each outcome, so that a table without any outcome still gives a model.
    prior = players.sparkSession.range(2).select(
        F.col("id").cast("double").alias("silent"), *[F.lit(0.0).alias(name) for name in CHURN_FEATURES], F.lit(0.01).alias("weight"))
    vectors = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features")
    learner = LogisticRegression(labelCol="silent", weightCol="weight", regParam=1e-3, maxIter=100)
    model = learner.fit(vectors.transform(examples.unionByName(prior)))
    scored = model.transform(vectors.transform(_churn_examples(players, F.array(F.lit(0)))))
    return scored.select(F.lit(as_of).alias("as_of_date"), "user_id", F.get(vector_to_array("probability"), F.lit(1)).alias("churn_risk"))
