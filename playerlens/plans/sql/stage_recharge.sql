-- Typed deposit order versions dated by creation time.
SELECT * FROM (
  SELECT trim(user_id, '''') AS user_id, channel_source, user_nickname,
    CASE WHEN user_lifetime_recharge IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(user_lifetime_recharge, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(user_lifetime_recharge, ''''), ',', '') AS DOUBLE) END AS user_lifetime_recharge, CASE WHEN user_lifetime_withdraw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(user_lifetime_withdraw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(user_lifetime_withdraw, ''''), ',', '') AS DOUBLE) END AS user_lifetime_withdraw,
    phone, CASE WHEN regexp_full_match(trim(created_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(created_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(created_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(created_time), '%Y/%m/%d %H:%M:%S') END AS created_time, ltrim(trim(trim(coalesce(order_id, ''), ''''), '"'), ' 	
') AS order_id, ltrim(trim(trim(coalesce(third_order_id, ''), ''''), '"'), ' 	
') AS third_order_id,
    CASE WHEN gain_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(gain_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(gain_amt_raw, ''''), ',', '') AS DOUBLE) END AS gain_amt_raw, CASE WHEN pay_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(pay_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(pay_amt_raw, ''''), ',', '') AS DOUBLE) END AS pay_amt_raw, CASE WHEN gift_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(gift_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(gift_amt_raw, ''''), ',', '') AS DOUBLE) END AS gift_amt_raw,
    pay_method, status_raw, CASE WHEN regexp_full_match(trim(pay_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(pay_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(pay_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(pay_time), '%Y/%m/%d %H:%M:%S') END AS pay_time, pay_channel, is_first_recharge_raw,
    CASE WHEN regexp_full_match(trim(register_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(register_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(register_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(register_time), '%Y/%m/%d %H:%M:%S') END AS register_time, CAST(CASE WHEN regexp_full_match(trim(created_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(created_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(created_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(created_time), '%Y/%m/%d %H:%M:%S') END AS DATE) AS biz_date, dt, source_file, file_hash, ingested_at
  FROM deposit_exports
) WHERE user_id IS NOT NULL AND user_id <> ''
