-- The first 20 players of the overview in numeric ID order.
SELECT as_of_date, user_id, state_4, lifecycle_tag, b_gap, r_gap, total_recharge_amount FROM user_overview
ORDER BY CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]{1,38}') THEN CAST(trim(user_id) AS DECIMAL(38,0)) END NULLS LAST, user_id
LIMIT 20
