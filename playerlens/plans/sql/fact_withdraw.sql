-- Latest version of each withdrawal.
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY withdraw_id ORDER BY coalesce(finish_time, submit_time, apply_time) DESC NULLS LAST,
      ingested_at DESC NULLS LAST, file_hash DESC NULLS LAST,
      user_id DESC NULLS LAST, status_raw DESC NULLS LAST, withdraw_amt_raw DESC NULLS LAST, biz_date DESC NULLS LAST) AS pick
  FROM stage_withdraw WHERE withdraw_id IS NOT NULL AND withdraw_id <> ''
) WHERE pick = 1
