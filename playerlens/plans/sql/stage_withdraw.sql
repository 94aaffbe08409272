-- Typed withdrawal versions dated by finish time.
SELECT * FROM (
  SELECT trim(withdraw_id, '''') AS withdraw_id, trim(user_id, '''') AS user_id, channel_source,
    trim(withdraw_order_id, '''') AS withdraw_order_id, trim(platform_order_id, '''') AS platform_order_id,
    CASE WHEN withdraw_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(withdraw_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(withdraw_amt_raw, ''''), ',', '') AS DOUBLE) END AS withdraw_amt_raw, first_withdraw_raw, CASE WHEN fee_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(fee_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(fee_amt_raw, ''''), ',', '') AS DOUBLE) END AS fee_amt_raw,
    CASE WHEN arrival_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(arrival_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(arrival_amt_raw, ''''), ',', '') AS DOUBLE) END AS arrival_amt_raw, status_raw, replace(trim(coalesce(reject_reason, ''), '"'), '""', '"') AS reject_reason,
    replace(trim(coalesce(withdraw_info, ''), '"'), '""', '"') AS withdraw_info, pay_channel, CASE WHEN regexp_full_match(trim(apply_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(apply_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(apply_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(apply_time), '%Y/%m/%d %H:%M:%S') END AS apply_time,
    CASE WHEN regexp_full_match(trim(submit_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(submit_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(submit_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(submit_time), '%Y/%m/%d %H:%M:%S') END AS submit_time, CASE WHEN regexp_full_match(trim(finish_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(finish_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(finish_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(finish_time), '%Y/%m/%d %H:%M:%S') END AS finish_time,
    CAST(CASE WHEN regexp_full_match(trim(finish_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(finish_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(finish_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(finish_time), '%Y/%m/%d %H:%M:%S') END AS DATE) AS biz_date, dt, source_file, file_hash, ingested_at
  FROM withdraw_exports
) WHERE user_id IS NOT NULL AND user_id <> ''
