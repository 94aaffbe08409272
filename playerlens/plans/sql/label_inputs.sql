-- What the labels read, per known player.
SELECT a.user_id, a.as_of_date, a.last_bet_day, a.last_recharge_day, a.last_withdraw_day,
  CAST(DATE '2026-03-31' - a.last_bet_day AS BIGINT) AS b_gap, CAST(DATE '2026-03-31' - a.last_recharge_day AS BIGINT) AS r_gap,
  CAST(DATE '2026-03-31' - CAST(u.register_time AS DATE) AS BIGINT) AS reg_gap,
  coalesce(c.total_recharge_count, 0) AS total_recharge_count, coalesce(c.total_recharge_amount, 0.0) AS total_recharge_amount,
  coalesce(c.total_recharge_amount, 0.0) / greatest(coalesce(CAST(DATE '2026-03-31' - CAST(u.register_time AS DATE) AS BIGINT), 0) + 1, 1) AS avg_recharge_per_day,
  m.bet_drop, m.rech_drop, m.wd_rate_short, m.wd_rate_long, m.bonus_rate_rech, m.bonus_rate_bet, m.p_short, m.p_long,
  m.pay_fail_rate_short, m.pay_fail_rate_long
FROM user_last_activity a JOIN fact_user u ON u.user_id = a.user_id
LEFT JOIN user_cumulative c ON c.user_id = a.user_id
LEFT JOIN user_window_metrics m ON m.user_id = a.user_id
