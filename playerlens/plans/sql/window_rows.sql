-- Records covered by the daily export windows of D = 2026-03-31.
SELECT 'user_reg_daily' AS task_variant, 'user' AS source, user_id AS record_key FROM fact_user
WHERE register_time BETWEEN TIMESTAMP '2026-03-31 00:00:00' AND TIMESTAMP '2026-03-31 23:59:59'
UNION ALL
SELECT 'user_login_daily', 'user', user_id FROM fact_user
WHERE last_login_time BETWEEN TIMESTAMP '2026-03-31 00:00:00' AND TIMESTAMP '2026-03-31 23:59:59'
UNION ALL
SELECT 'recharge_window_3d', 'recharge', order_id FROM fact_recharge
WHERE created_time BETWEEN TIMESTAMP '2026-03-29 00:00:00' AND TIMESTAMP '2026-03-31 23:59:59'
UNION ALL
SELECT 'withdraw_window_3d', 'withdraw', withdraw_id FROM fact_withdraw
WHERE apply_time BETWEEN TIMESTAMP '2026-03-29 00:00:00' AND TIMESTAMP '2026-03-31 23:59:59'
UNION ALL
SELECT 'bet_daily', 'bet', user_id || '|' || strftime(biz_date, '%Y-%m-%d') || '|' || bet_id FROM fact_bet
WHERE biz_date = DATE '2026-03-31'
UNION ALL
SELECT 'bonus_daily', 'bonus', user_id || '|' || strftime(claim_time, '%Y-%m-%d %H:%M:%S') || '|' || CAST(bonus_amt_raw AS VARCHAR)
FROM fact_bonus
WHERE claim_time BETWEEN TIMESTAMP '2026-03-31 00:00:00' AND TIMESTAMP '2026-03-31 23:59:59'
