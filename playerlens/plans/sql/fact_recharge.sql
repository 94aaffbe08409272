-- Latest version of each deposit order.
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY coalesce(pay_time, created_time) DESC NULLS LAST,
      ingested_at DESC NULLS LAST, file_hash DESC NULLS LAST,
      user_id DESC NULLS LAST, status_raw DESC NULLS LAST, pay_amt_raw DESC NULLS LAST, biz_date DESC NULLS LAST) AS pick
  FROM stage_recharge WHERE order_id <> ''
) WHERE pick = 1
