-- The bonus file that counts for each load date.
SELECT dt, file_hash FROM (
  SELECT dt, hash AS file_hash,
    row_number() OVER (PARTITION BY dt ORDER BY
      CASE WHEN task_variant = 'bonus_daily' THEN 0 ELSE 1 END,
      coalesce(created_at, inserted_at) DESC NULLS LAST,
      coalesce("rows", 0) DESC,
      hash DESC NULLS LAST) AS pick
  FROM file_ledger WHERE source = 'bonus'
) WHERE pick = 1
