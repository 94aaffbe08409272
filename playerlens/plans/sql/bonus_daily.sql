-- Counted bonuses per player and claim day.
SELECT user_id, biz_date, CAST(count(*) AS BIGINT) AS bonus_cnt,
  CAST(sum(CAST(coalesce(bonus_amt_raw, 0) AS DECIMAL(38,6))) AS DOUBLE) AS bonus_amt
FROM fact_bonus GROUP BY user_id, biz_date
