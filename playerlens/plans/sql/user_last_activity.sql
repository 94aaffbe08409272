-- Last activity days up to D per known player.
SELECT u.user_id, DATE '2026-03-31' AS as_of_date,
  (SELECT max(biz_date) FROM fact_bet f WHERE f.user_id = u.user_id AND f.biz_date <= DATE '2026-03-31') AS last_bet_day,
  (SELECT max(biz_date) FROM fact_recharge f WHERE f.user_id = u.user_id AND f.biz_date <= DATE '2026-03-31' AND f.status_raw = '充值成功') AS last_recharge_day,
  (SELECT max(biz_date) FROM fact_recharge f WHERE f.user_id = u.user_id AND f.biz_date <= DATE '2026-03-31') AS last_recharge_attempt_day,
  (SELECT max(biz_date) FROM fact_withdraw f WHERE f.user_id = u.user_id AND f.biz_date <= DATE '2026-03-31' AND f.status_raw = '三方付款成功') AS last_withdraw_day
FROM fact_user u
