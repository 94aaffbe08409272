-- Stuck deposits per channel over the short and long windows that end on each day of March.
SELECT as_of_date, pay_channel, orders, stuck, stuck_players, stuck_amt, fail_rate_short, stuck / orders AS fail_rate_long,
  CASE WHEN fail_rate_short >= pay_fail_th THEN 'acute' WHEN stuck / orders >= pay_fail_th THEN 'persistent' ELSE 'normal' END AS friction_tag
FROM (
  SELECT CAST(d AS DATE) AS as_of_date, r.pay_channel, any_value(pay_fail_th) AS pay_fail_th,
    count(*) FILTER (late < pf_l) AS orders, count(*) FILTER (late < pf_l AND waits) AS stuck,
    count(DISTINCT user_id) FILTER (late < pf_l AND waits) AS stuck_players,
    CAST(coalesce(sum(CAST(pay_amt_raw AS DECIMAL(38,6))) FILTER (late < pf_l AND waits), 0) AS DOUBLE) AS stuck_amt,
    count(*) FILTER (late < pf_s AND waits) / nullif(count(*) FILTER (late < pf_s), 0) AS fail_rate_short
  FROM range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01', INTERVAL 1 DAY) days(d), resolve_thresholds t,
    (SELECT *, status_raw IS NOT DISTINCT FROM '支付中' AS waits FROM fact_recharge) r,
    LATERAL (SELECT CAST(d AS DATE) - r.biz_date AS late)
  WHERE late >= 0
  GROUP BY ALL
) WHERE orders > 0
