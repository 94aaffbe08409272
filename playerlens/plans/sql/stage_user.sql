-- Typed player snapshots, one row per raw row with a non-empty cleaned ID.
SELECT * FROM (
  SELECT trim(user_id, '''') AS user_id, user_name, phone, bank_card, trim(parent_user_id, '''') AS parent_user_id,
    CASE WHEN regexp_full_match(trim(vip_level), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(round_even(CAST(trim(vip_level) AS DOUBLE), 0) AS INTEGER) END AS vip_level, CASE WHEN regexp_full_match(trim(distribution_level), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(round_even(CAST(trim(distribution_level) AS DOUBLE), 0) AS INTEGER) END AS distribution_level, channel_raw,
    CASE WHEN regexp_full_match(trim(register_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(register_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(register_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(register_time), '%Y/%m/%d %H:%M:%S') END AS register_time, register_ip, CASE WHEN regexp_full_match(trim(last_login_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(last_login_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(last_login_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(last_login_time), '%Y/%m/%d %H:%M:%S') END AS last_login_time,
    CASE WHEN regexp_full_match(trim(first_recharge_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(first_recharge_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(first_recharge_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(first_recharge_time), '%Y/%m/%d %H:%M:%S') END AS first_recharge_time,
    CASE WHEN turnover_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(turnover_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(turnover_amt_raw, ''''), ',', '') AS DOUBLE) END AS turnover_amt_raw, CASE WHEN lifetime_recharge_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(lifetime_recharge_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(lifetime_recharge_amt_raw, ''''), ',', '') AS DOUBLE) END AS lifetime_recharge_amt_raw,
    CASE WHEN lifetime_withdraw_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(lifetime_withdraw_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(lifetime_withdraw_amt_raw, ''''), ',', '') AS DOUBLE) END AS lifetime_withdraw_amt_raw, CASE WHEN cash_balance_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(cash_balance_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(cash_balance_raw, ''''), ',', '') AS DOUBLE) END AS cash_balance_raw,
    CASE WHEN jcoin_balance_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(jcoin_balance_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(jcoin_balance_raw, ''''), ',', '') AS DOUBLE) END AS jcoin_balance_raw, account_status_raw,
    CAST(CASE WHEN regexp_full_match(trim(register_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(register_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(register_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(register_time), '%Y/%m/%d %H:%M:%S') END AS DATE) AS biz_date, dt, source_file, file_hash, ingested_at
  FROM user_exports
) WHERE user_id IS NOT NULL AND user_id <> ''
