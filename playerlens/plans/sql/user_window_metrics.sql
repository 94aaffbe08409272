-- Ten behaviour features per profiled player.
SELECT w.user_id,
  CASE WHEN t.bet_s = 0 OR t.bet_l = 0 OR w.bet_amt_l = 0 THEN NULL ELSE (w.bet_amt_s / t.bet_s) / (w.bet_amt_l / t.bet_l) END AS bet_drop,
  CASE WHEN t.bet_s = 0 OR t.bet_l = 0 OR w.rech_amt_l = 0 THEN NULL ELSE (w.rech_amt_s / t.bet_s) / (w.rech_amt_l / t.bet_l) END AS rech_drop,
  CASE WHEN w.wd_rech_amt_s = 0 THEN NULL ELSE w.wd_amt_s / w.wd_rech_amt_s END AS wd_rate_short,
  CASE WHEN w.wd_rech_amt_l = 0 THEN NULL ELSE w.wd_amt_l / w.wd_rech_amt_l END AS wd_rate_long,
  CASE WHEN w.bonus_rech_amt_l = 0 THEN NULL ELSE w.bonus_amt_l / w.bonus_rech_amt_l END AS bonus_rate_rech,
  CASE WHEN w.bonus_bet_amt_l = 0 THEN NULL ELSE w.bonus_amt_l / w.bonus_bet_amt_l END AS bonus_rate_bet,
  w.p_s_val AS p_short, w.p_l_val AS p_long,
  CASE WHEN w.pay_attempt_s = 0 THEN NULL ELSE CAST(w.pay_fail_s AS DOUBLE) / w.pay_attempt_s END AS pay_fail_rate_short,
  CASE WHEN w.pay_attempt_l = 0 THEN NULL ELSE CAST(w.pay_fail_l AS DOUBLE) / w.pay_attempt_l END AS pay_fail_rate_long,
  w.bet_cnt_s, w.bet_cnt_l, w.rech_cnt_s, w.rech_cnt_l, w.wd_amt_s, w.wd_rech_amt_s, w.wd_amt_l, w.wd_rech_amt_l, w.bonus_amt_l
FROM trailing_window_sums w CROSS JOIN resolve_thresholds t
