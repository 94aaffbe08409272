-- Day D's bonus count and amount in bonus facts against the daily profile.
SELECT 'bonus_count' AS "check", 'block' AS severity, CAST(f.n - p.n AS VARCHAR) AS observed, f.n = p.n AS passed
FROM (SELECT count(*) AS n FROM fact_bonus WHERE biz_date = DATE '2026-03-31') f,
     (SELECT coalesce(sum(bonus_cnt), 0) AS n FROM user_profile_daily WHERE biz_date = DATE '2026-03-31') p
UNION ALL
SELECT 'bonus_amount', 'block',
  regexp_replace(regexp_replace(CAST(CAST(abs(f.a - p.a) AS DECIMAL(38,6)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''),
  abs(f.a - p.a) <= 1e-6
FROM (SELECT coalesce(sum(CAST(coalesce(bonus_amt_raw, 0) AS DECIMAL(38,6))), 0) AS a FROM fact_bonus WHERE biz_date = DATE '2026-03-31') f,
     (SELECT coalesce(sum(CAST(bonus_amt AS DECIMAL(38,6))), 0) AS a FROM user_profile_daily WHERE biz_date = DATE '2026-03-31') p
