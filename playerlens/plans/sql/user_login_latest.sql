-- Latest login per player.
SELECT user_id, max(last_login_time) AS last_login_time_latest FROM stage_user GROUP BY user_id
