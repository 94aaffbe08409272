-- Typed claims of the authoritative bonus files.
SELECT * FROM (
  SELECT trim(b.user_id, '''') AS user_id, CASE WHEN b.bonus_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(b.bonus_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(b.bonus_amt_raw, ''''), ',', '') AS DOUBLE) END AS bonus_amt_raw, CASE WHEN regexp_full_match(trim(b.claim_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(b.claim_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(b.claim_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(b.claim_time), '%Y/%m/%d %H:%M:%S') END AS claim_time,
    b.bonus_type, CASE WHEN regexp_full_match(trim(b.register_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(b.register_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(b.register_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(b.register_time), '%Y/%m/%d %H:%M:%S') END AS register_time, b.register_ip,
    CASE WHEN regexp_full_match(trim(b.first_recharge_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(b.first_recharge_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(b.first_recharge_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(b.first_recharge_time), '%Y/%m/%d %H:%M:%S') END AS first_recharge_time, b.channel_id,
    CAST(CASE WHEN regexp_full_match(trim(b.claim_time), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(b.claim_time), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(b.claim_time), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(trim(b.claim_time), '%Y/%m/%d %H:%M:%S') END AS DATE) AS biz_date, b.dt, b.source_file, b.file_hash, b.ingested_at
  FROM bonus_exports b JOIN authoritative_bonus_file a ON a.dt = b.dt AND a.file_hash = b.file_hash
) WHERE user_id IS NOT NULL AND user_id <> ''
