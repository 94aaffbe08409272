"""Independent DuckDB SQL stating what each job returns, written apart from the Spark plans.

Each file in ``sql/`` computes one table from the tables below it, over views
named after the stored tables. ``oracle_query(name)`` chains the layers as
common table expressions and selects the named one, so a test can compare a
Spark job with the same rules stated in plain SQL.
"""

from __future__ import annotations

from importlib import resources

# Layers in dependency order.
LAYERS = (
    "stage_user", "stage_recharge", "stage_withdraw", "stage_bet", "authoritative_bonus_file",
    "stage_bonus", "fact_user", "fact_recharge", "fact_withdraw", "fact_bet", "fact_bonus",
    "user_login_latest", "recharge_daily", "withdraw_daily", "bet_daily", "bonus_daily",
    "activity_spine", "user_profile_daily", "resolve_thresholds", "user_last_activity",
    "trailing_window_sums", "user_window_metrics", "user_cumulative", "label_inputs",
    "user_state_engine", "user_overview", "standardize_codes", "id_audit", "order_status_history",
    "user_full_backfill", "state_by_channel", "user_lookup", "gate_label_domain", "gate_bonus_reconciliation",
    "gate_status_drift", "daily_active_players_approx", "window_rows", "run_summary",
    "load_audit", "missed_exports", "cohort_retention", "pay_channel_friction",
)

# Queries answered by a projection of a layer.
PROJECTIONS = {
    "label_state": ("user_state_engine", "user_id, state_4"),
    "label_lifecycle": ("user_state_engine", "user_id, lifecycle_tag"),
    "label_sub_state": ("user_state_engine", "user_id, sub_state"),
    "label_decay": ("user_state_engine", "user_id, reason_code"),
    "label_funding": ("user_state_engine", "user_id, funding_type"),
    "label_pay_friction": ("user_state_engine", "user_id, pay_friction_tag"),
    "label_profit": ("user_state_engine", "user_id, profit_reason_tag"),
}


def layer_sql(name: str) -> str:
    text = resources.files("playerlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    body = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(body).strip()


def oracle_query(name: str) -> str:
    """Complete DuckDB SQL for a query over the stored tables."""
    target, cols = PROJECTIONS.get(name, (name, "*"))
    upto = LAYERS[: LAYERS.index(target) + 1]
    ctes = ",\n".join(f"{layer} AS (\n{layer_sql(layer)}\n)" for layer in upto)
    return f"WITH {ctes}\nSELECT {cols} FROM {target}"


def oracle_names() -> tuple[str, ...]:
    return LAYERS + tuple(PROJECTIONS)
