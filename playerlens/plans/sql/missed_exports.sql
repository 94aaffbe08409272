-- Every export planned for the first quarter: loaded, inside another load's window, or missing.
SELECT biz_date, source, task_variant, window_start, window_end, files,
  CASE WHEN files > 0 THEN 'loaded' WHEN wider > 0 THEN 'covered' ELSE 'missing' END AS status
FROM (
  SELECT p.*,
    count(*) FILTER (f.task_variant = p.task_variant AND f.window_start = p.window_start AND f.window_end = p.window_end) AS files,
    count(*) FILTER (f.window_start <= p.window_start AND f.window_end >= p.window_end AND f.task_variant IS NOT NULL
      AND (p.source <> 'user' OR starts_with(f.task_variant, 'user_login_') = (p.task_variant = 'user_login_daily'))) AS wider
  FROM (
    SELECT CAST(d AS DATE) AS biz_date, split_part(name, '_', 1) AS source, name AS task_variant,
      d - to_days(CAST(back AS INTEGER)) AS window_start, d + INTERVAL 1 DAY - INTERVAL 1 SECOND AS window_end
    FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 DAY) days(d),
      (VALUES ('user_reg_daily', 0), ('user_login_daily', 0), ('bet_daily', 0), ('bonus_daily', 0), ('recharge_window_3d', 2),
        ('withdraw_window_3d', 2), ('user_full_weekly', 3649), ('recharge_full_weekly', 29), ('withdraw_full_weekly', 29)) plan(name, back)
    WHERE name NOT LIKE '%weekly' OR dayname(d) = 'Sunday'
  ) p LEFT JOIN file_ledger f ON f.source = p.source
  GROUP BY ALL
)
