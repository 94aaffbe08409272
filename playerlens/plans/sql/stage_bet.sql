-- Typed bets dated by the export's date column.
SELECT * FROM (
  SELECT CASE WHEN regexp_full_match(bet_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(bet_date, '%Y/%m/%d') AS DATE) WHEN regexp_full_match(bet_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(bet_date, '%Y-%m-%d') AS DATE) END AS biz_date, trim(bet_id, '''') AS bet_id, channel_source, trim(user_id, '''') AS user_id,
    user_phone, game_type, platform_name, sub_game_name, currency,
    CASE WHEN bet_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(bet_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(bet_amt_raw, ''''), ',', '') AS DOUBLE) END AS bet_amt_raw, CASE WHEN payout_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(payout_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(payout_amt_raw, ''''), ',', '') AS DOUBLE) END AS payout_amt_raw,
    CASE WHEN profit_amt_raw IS NULL THEN 0.0 WHEN regexp_full_match(replace(trim(profit_amt_raw, ''''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(profit_amt_raw, ''''), ',', '') AS DOUBLE) END AS profit_amt_raw, dt, source_file, file_hash, ingested_at
  FROM bet_exports
) WHERE user_id IS NOT NULL AND user_id <> ''
