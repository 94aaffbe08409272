-- Exact distinct betting and paying players per day.
SELECT biz_date, CAST(count(DISTINCT user_id) FILTER (WHERE bet_cnt > 0) AS DOUBLE) AS bettors,
  CAST(count(DISTINCT user_id) FILTER (WHERE recharge_cnt_success > 0) AS DOUBLE) AS payers
FROM user_profile_daily WHERE biz_date IS NOT NULL GROUP BY biz_date
