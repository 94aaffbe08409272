-- Deposits per player and creation day.
SELECT user_id, biz_date,
  CAST(sum(CASE WHEN status_raw = '充值成功' THEN CAST(coalesce(pay_amt_raw, 0) AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS recharge_amt_success,
  CAST(count(*) FILTER (WHERE status_raw = '充值成功') AS BIGINT) AS recharge_cnt_success,
  CAST(count(*) AS BIGINT) AS recharge_cnt_total,
  CAST(count(*) FILTER (WHERE status_raw = '支付中') AS BIGINT) AS recharge_cnt_fail
FROM fact_recharge GROUP BY user_id, biz_date
