"""Publish gates: one-row aggregates turned into (check, severity, observed, passed) rows.

Each gate is a single global aggregate (partial per task, one tiny final
merge); several gates over the same input share one ``agg``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.clean import MONEY_SCALE, MONEY_SUM_TYPE, not_blank, to_micros
from playerlens.operators.labels import STATES

GATE_COLUMNS = ("check", "severity", "observed", "passed")
BLOCK = "block"
WARN = "warn"


def _plain_decimal(c: Column) -> Column:
    """Exact decimal text without trailing zeros (``12``, ``0.5``)."""
    text = c.cast(MONEY_SUM_TYPE).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def _rows(agg: DataFrame, rows: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """Turn one aggregate row into several gate rows with ``inline``."""
    structs = [
        F.struct(F.lit(check).alias("check"), F.lit(sev).alias("severity"),
                 observed.cast("string").alias("observed"), passed.alias("passed"))
        for check, sev, observed, passed in rows
    ]
    return agg.select(F.inline(F.array(*structs)))


def overview_gates(overview: DataFrame, as_of: dt.date, with_domain: bool = False) -> DataFrame:
    """Non-empty, not-null and date-range gates over the overview, from one aggregate.

    With ``with_domain`` the state-domain check is added to the same aggregate
    (the overview holds the label table's rows), so the labels are evaluated once.
    """
    agg = overview.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("user_id").isNull() | F.col("state_4").isNull() | F.col("as_of_date").isNull())
        .alias("n_null"),
        F.max("as_of_date").alias("max_date"),
        F.count_if(F.col("state_4").isNotNull() & ~F.col("state_4").isin(*STATES)).alias("bad"),
    )
    rows = [
        ("overview_non_empty", BLOCK, F.col("n"), F.col("n") > 0),
        ("overview_not_null", BLOCK, F.col("n_null"), F.col("n_null") == 0),
        ("overview_date_range", BLOCK, F.date_format("max_date", "yyyy-MM-dd"),
         F.coalesce(F.col("max_date") <= F.lit(as_of), F.lit(False))),
    ]
    if with_domain:
        rows.append(("label_domain", BLOCK, F.col("bad"), F.col("bad") == 0))
    return _rows(agg, rows)


def gate_non_empty(overview: DataFrame, as_of: dt.date) -> DataFrame:
    return overview_gates(overview, as_of).where(F.col("check") == "overview_non_empty")


def gate_not_null(overview: DataFrame, as_of: dt.date) -> DataFrame:
    return overview_gates(overview, as_of).where(F.col("check") == "overview_not_null")


def gate_date_range(overview: DataFrame, as_of: dt.date) -> DataFrame:
    return overview_gates(overview, as_of).where(F.col("check") == "overview_date_range")


def gate_label_domain(engine: DataFrame) -> DataFrame:
    """Every non-NULL state is one of the seven known states."""
    agg = engine.agg(F.count_if(F.col("state_4").isNotNull() & ~F.col("state_4").isin(*STATES)).alias("bad"))
    return _rows(agg, [("label_domain", BLOCK, F.col("bad"), F.col("bad") == 0)])


def gate_login_freshness(fact_user: DataFrame, as_of: dt.date) -> DataFrame:
    """Warn when the latest login is missing or before D-1."""
    agg = fact_user.agg(F.max("last_login_time").alias("latest"))
    return _rows(agg, [(
        "login_freshness", WARN, F.date_format("latest", "yyyy-MM-dd HH:mm:ss"),
        F.coalesce(F.to_date("latest") >= F.lit(as_of - dt.timedelta(days=1)), F.lit(False)),
    )])


def gate_bonus_reconciliation(fact_bonus: DataFrame, profile: DataFrame, as_of: dt.date) -> DataFrame:
    """Block when day D's bonus count or amount differs between bonus facts and the profile."""
    facts = fact_bonus.where(F.col("biz_date") == F.lit(as_of)).agg(
        F.count(F.lit(1)).alias("fact_cnt"),
        F.sum(to_micros(F.coalesce("bonus_amt_raw", F.lit(0.0)))).alias("fact_amt"),
    )
    prof = profile.where(F.col("biz_date") == F.lit(as_of)).agg(
        F.coalesce(F.sum("bonus_cnt"), F.lit(0)).alias("prof_cnt"),
        F.sum(to_micros(F.coalesce("bonus_amt", F.lit(0.0)))).alias("prof_amt"),
    )
    both = facts.withColumn("_one", F.lit(1)).join(prof.withColumn("_one", F.lit(1)), "_one")
    cnt = F.col("fact_cnt") - F.col("prof_cnt")
    micros = F.abs(F.coalesce("fact_amt", F.lit(0)) - F.coalesce("prof_amt", F.lit(0)))
    amount = micros.cast(MONEY_SUM_TYPE) / F.lit(MONEY_SCALE)
    return _rows(both, [
        ("bonus_count", BLOCK, cnt, cnt == 0),
        ("bonus_amount", BLOCK, _plain_decimal(amount), micros <= F.lit(1)),
    ])


def status_drift(staged: DataFrame, key: str, as_of: dt.date, check: str, minimum: int = 100) -> DataFrame:
    """Warn when there are at least ``minimum`` recent keys and none changed status.

    Reads staged versions (not facts) with ``biz_date`` in [D-2, D]: keys are
    grouped once (partial aggregation absorbs hot keys), then counted.
    """
    recent = staged.where(
        F.col("biz_date").between(F.lit(as_of - dt.timedelta(days=2)), F.lit(as_of)) & not_blank(key)
    )
    per_key = recent.groupBy(key).agg(F.countDistinct("status_raw").alias("n_status"))
    agg = per_key.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("n_status") > 1).alias("n_changed"),
    )
    return agg.select(
        F.lit(check).alias("check"), F.lit(WARN).alias("severity"),
        F.col("n_keys").cast("bigint").alias("n_keys"), F.col("n_changed").cast("bigint").alias("n_changed"),
        (~((F.col("n_keys") >= minimum) & (F.col("n_changed") == 0))).alias("passed"),
    )


def gate_status_drift(stage_recharge: DataFrame, stage_withdraw: DataFrame, as_of: dt.date) -> DataFrame:
    return status_drift(stage_recharge, "order_id", as_of, "recharge_status_drift").unionByName(
        status_drift(stage_withdraw, "withdraw_id", as_of, "withdraw_status_drift")
    )


ALL_SOURCES = ("user", "recharge", "withdraw", "bet", "bonus")


def quality_gates(
    overview: DataFrame,
    engine: DataFrame,
    fact_user: DataFrame,
    fact_bonus: DataFrame,
    profile: DataFrame,
    stage_recharge: DataFrame,
    stage_withdraw: DataFrame,
    as_of: dt.date,
    sources: tuple[str, ...] = ALL_SOURCES,
    check_login: bool = True,
    check_drift: bool = True,
) -> DataFrame:
    """All gates for D with one ``blocked`` verdict: any failed blocking gate blocks."""
    parts = [overview_gates(overview, as_of, with_domain=True)]
    if "bonus" in sources:
        parts.append(gate_bonus_reconciliation(fact_bonus, profile, as_of))
    if "user" in sources and check_login:
        parts.append(gate_login_freshness(fact_user, as_of))
    if check_drift:
        drift = []
        if "recharge" in sources:
            drift.append(status_drift(stage_recharge, "order_id", as_of, "recharge_status_drift"))
        if "withdraw" in sources:
            drift.append(status_drift(stage_withdraw, "withdraw_id", as_of, "withdraw_status_drift"))
        for d in drift:
            parts.append(d.select("check", "severity", F.col("n_changed").cast("string").alias("observed"), "passed"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # At most nine gate rows: one window over all of them computes the verdict
    # without evaluating the gates a second time.
    everything = Window.partitionBy(F.lit(1))
    failed_block = F.max(F.when((F.col("severity") == BLOCK) & ~F.col("passed"), 1).otherwise(0)).over(everything)
    return rows.select(*GATE_COLUMNS, (failed_block == 1).alias("blocked"))
