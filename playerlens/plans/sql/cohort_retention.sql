-- Players per registration week and later week: who bet, paid or did either from the registration date on.
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_later, count(DISTINCT c.user_id) AS players,
  count(DISTINCT c.user_id) FILTER (p.bet_cnt > 0) AS bettors, count(DISTINCT c.user_id) FILTER (p.recharge_cnt_success > 0) AS payers,
  count(DISTINCT c.user_id) FILTER (p.bet_cnt > 0 OR p.recharge_cnt_success > 0) AS active, active / players AS retention
FROM (SELECT user_id, CAST(register_time AS DATE) AS registered, CAST(date_trunc('week', register_time) AS DATE) AS cohort_week
      FROM fact_user WHERE register_time < TIMESTAMP '2026-03-30') c
JOIN (SELECT CAST(d AS DATE) AS week FROM range(TIMESTAMP '2026-01-05', TIMESTAMP '2026-03-24', INTERVAL 7 DAY) t(d)) w ON w.week >= c.cohort_week
LEFT JOIN user_profile_daily p ON p.user_id = c.user_id AND p.biz_date >= c.registered AND p.biz_date BETWEEN w.week AND w.week + 6
GROUP BY c.cohort_week, w.week
