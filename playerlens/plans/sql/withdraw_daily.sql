-- Withdrawals per player and finish day.
SELECT user_id, biz_date,
  CAST(sum(CASE WHEN status_raw = '三方付款成功' THEN CAST(coalesce(withdraw_amt_raw, 0) AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS withdraw_amt_success,
  CAST(count(*) AS BIGINT) AS withdraw_cnt_total,
  CAST(count(*) FILTER (WHERE status_raw = '三方付款成功') AS BIGINT) AS withdraw_cnt_success,
  CAST(count(*) FILTER (WHERE status_raw = '三方付款失败') AS BIGINT) AS withdraw_cnt_fail,
  CAST(count(*) FILTER (WHERE status_raw = '审核拒绝') AS BIGINT) AS withdraw_cnt_reject
FROM fact_withdraw GROUP BY user_id, biz_date
