-- Label settings as one row, fallbacks for absent keys.
SELECT CAST(coalesce(max(CASE WHEN key = 'stable_b_gap_threshold' THEN value END), 2) AS DOUBLE) AS stable_b,
  CAST(coalesce(max(CASE WHEN key = 'stable_r_gap_threshold' THEN value END), 5) AS DOUBLE) AS stable_r,
  CAST(coalesce(max(CASE WHEN key = 'lost_b_gap_threshold' THEN value END), 5) AS DOUBLE) AS lost_b,
  CAST(coalesce(max(CASE WHEN key = 'lost_r_gap_threshold' THEN value END), 10) AS DOUBLE) AS lost_r,
  CAST(coalesce(max(CASE WHEN key = 'bet_drop_threshold' THEN value END), 0.6) AS DOUBLE) AS bet_drop_th,
  CAST(coalesce(max(CASE WHEN key = 'rech_drop_threshold' THEN value END), 0.6) AS DOUBLE) AS rech_drop_th,
  CAST(coalesce(max(CASE WHEN key = 'wd_rate_long_threshold' THEN value END), 0.8) AS DOUBLE) AS wd_long_th,
  CAST(coalesce(max(CASE WHEN key = 'pay_friction_fail_rate_threshold' THEN value END), 0.5) AS DOUBLE) AS pay_fail_th,
  CAST(round_even(coalesce(max(CASE WHEN key = 'bet_drop_short_days' THEN value END), 7), 0) AS INTEGER) AS bet_s,
  CAST(round_even(coalesce(max(CASE WHEN key = 'bet_drop_long_days' THEN value END), 30), 0) AS INTEGER) AS bet_l,
  CAST(round_even(coalesce(max(CASE WHEN key = 'wd_short_days' THEN value END), 7), 0) AS INTEGER) AS wd_s,
  CAST(round_even(coalesce(max(CASE WHEN key = 'wd_long_days' THEN value END), 30), 0) AS INTEGER) AS wd_l,
  CAST(round_even(coalesce(max(CASE WHEN key = 'p_short_days' THEN value END), 7), 0) AS INTEGER) AS p_s,
  CAST(round_even(coalesce(max(CASE WHEN key = 'p_long_days' THEN value END), 30), 0) AS INTEGER) AS p_l,
  CAST(round_even(coalesce(max(CASE WHEN key = 'pay_friction_short_days' THEN value END), 1), 0) AS INTEGER) AS pf_s,
  CAST(round_even(coalesce(max(CASE WHEN key = 'pay_friction_long_days' THEN value END), 3), 0) AS INTEGER) AS pf_l
FROM thresholds
