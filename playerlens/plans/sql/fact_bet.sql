-- Latest version of each bet.
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, biz_date, bet_id ORDER BY ingested_at DESC NULLS LAST,
      file_hash DESC NULLS LAST,
      bet_amt_raw DESC NULLS LAST, payout_amt_raw DESC NULLS LAST, profit_amt_raw DESC NULLS LAST) AS pick
  FROM stage_bet WHERE bet_id IS NOT NULL AND bet_id <> ''
) WHERE pick = 1
