-- Distinct recent keys and keys with several statuses, deposits and withdrawals.
SELECT 'recharge_status_drift' AS "check", 'warn' AS severity, CAST(count(*) AS BIGINT) AS n_keys,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_changed, NOT (count(*) >= 100 AND count(*) FILTER (WHERE n > 1) = 0) AS passed
FROM (SELECT order_id, count(DISTINCT status_raw) AS n FROM stage_recharge
      WHERE biz_date BETWEEN DATE '2026-03-29' AND DATE '2026-03-31' AND order_id <> '' GROUP BY order_id)
UNION ALL
SELECT 'withdraw_status_drift', 'warn', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE n > 1) AS BIGINT),
  NOT (count(*) >= 100 AND count(*) FILTER (WHERE n > 1) = 0)
FROM (SELECT withdraw_id, count(DISTINCT status_raw) AS n FROM stage_withdraw
      WHERE biz_date BETWEEN DATE '2026-03-29' AND DATE '2026-03-31' AND withdraw_id <> '' GROUP BY withdraw_id)
