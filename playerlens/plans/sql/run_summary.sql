-- Overview size and date for D, logins loaded on 2026-04-01 and status changes in that batch.
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM user_overview) AS overview_rows,
  (SELECT max(as_of_date) FROM user_overview) AS overview_max_date,
  (SELECT CAST(count(*) AS BIGINT) FROM stage_user WHERE dt = DATE '2026-04-01' AND last_login_time IS NOT NULL) AS login_rows,
  CAST((SELECT count(*) FROM (SELECT order_id FROM stage_recharge WHERE dt = DATE '2026-04-01' AND order_id <> ''
                              GROUP BY order_id HAVING count(DISTINCT status_raw) > 1))
     + (SELECT count(*) FROM (SELECT withdraw_id FROM stage_withdraw WHERE dt = DATE '2026-04-01' AND withdraw_id <> ''
                              GROUP BY withdraw_id HAVING count(DISTINCT status_raw) > 1)) AS BIGINT) AS status_updates
