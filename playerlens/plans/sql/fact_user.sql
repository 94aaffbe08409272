-- Newest version per player with the all-time latest login.
SELECT * EXCLUDE (pick) FROM (
  SELECT * REPLACE (max(last_login_time) OVER (PARTITION BY user_id) AS last_login_time),
    row_number() OVER (PARTITION BY user_id ORDER BY coalesce(last_login_time, register_time) DESC NULLS LAST,
      ingested_at DESC NULLS LAST, file_hash DESC NULLS LAST, user_id DESC NULLS LAST, user_name DESC NULLS LAST, phone DESC NULLS LAST, bank_card DESC NULLS LAST, parent_user_id DESC NULLS LAST, vip_level DESC NULLS LAST, distribution_level DESC NULLS LAST, channel_raw DESC NULLS LAST, register_time DESC NULLS LAST, register_ip DESC NULLS LAST, last_login_time DESC NULLS LAST, first_recharge_time DESC NULLS LAST, turnover_amt_raw DESC NULLS LAST, lifetime_recharge_amt_raw DESC NULLS LAST, lifetime_withdraw_amt_raw DESC NULLS LAST, cash_balance_raw DESC NULLS LAST, jcoin_balance_raw DESC NULLS LAST, account_status_raw DESC NULLS LAST, biz_date DESC NULLS LAST, dt DESC NULLS LAST, source_file DESC NULLS LAST, file_hash DESC NULLS LAST, ingested_at DESC NULLS LAST) AS pick
  FROM stage_user
) WHERE pick = 1
