-- Every (player, day) with activity.
SELECT user_id, biz_date FROM fact_recharge UNION SELECT user_id, biz_date FROM fact_withdraw
UNION SELECT user_id, biz_date FROM fact_bet UNION SELECT user_id, biz_date FROM fact_bonus
