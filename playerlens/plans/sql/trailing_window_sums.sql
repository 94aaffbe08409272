-- Window sums per profiled player.
SELECT p.user_id,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_s - 1) AND DATE '2026-03-31' THEN p.bet_cnt ELSE 0 END) AS BIGINT) AS bet_cnt_s,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_s - 1) AND DATE '2026-03-31' THEN CAST(p.bet_amt AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS bet_amt_s,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_s - 1) AND DATE '2026-03-31' THEN p.recharge_cnt_success ELSE 0 END) AS BIGINT) AS rech_cnt_s,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_s - 1) AND DATE '2026-03-31' THEN CAST(p.recharge_amt_success AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS rech_amt_s,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_l - 1) AND DATE '2026-03-31' THEN p.bet_cnt ELSE 0 END) AS BIGINT) AS bet_cnt_l,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_l - 1) AND DATE '2026-03-31' THEN CAST(p.bet_amt AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS bet_amt_l,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_l - 1) AND DATE '2026-03-31' THEN p.recharge_cnt_success ELSE 0 END) AS BIGINT) AS rech_cnt_l,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_l - 1) AND DATE '2026-03-31' THEN CAST(p.recharge_amt_success AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS rech_amt_l,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.wd_s - 1) AND DATE '2026-03-31' THEN CAST(p.withdraw_amt_success AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS wd_amt_s,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.wd_s - 1) AND DATE '2026-03-31' THEN CAST(p.recharge_amt_success AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS wd_rech_amt_s,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.wd_l - 1) AND DATE '2026-03-31' THEN CAST(p.withdraw_amt_success AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS wd_amt_l,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.wd_l - 1) AND DATE '2026-03-31' THEN CAST(p.recharge_amt_success AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS wd_rech_amt_l,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.p_s - 1) AND DATE '2026-03-31' THEN CAST(p.profit AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS p_s_val,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.p_l - 1) AND DATE '2026-03-31' THEN CAST(p.profit AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS p_l_val,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_l - 1) AND DATE '2026-03-31' THEN CAST(p.bonus_amt AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS bonus_amt_l,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_l - 1) AND DATE '2026-03-31' THEN CAST(p.bet_amt AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS bonus_bet_amt_l,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.bet_l - 1) AND DATE '2026-03-31' THEN CAST(p.recharge_amt_success AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) AS bonus_rech_amt_l,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.pf_s - 1) AND DATE '2026-03-31' THEN p.recharge_cnt_total ELSE 0 END) AS BIGINT) AS pay_attempt_s,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.pf_s - 1) AND DATE '2026-03-31' THEN p.recharge_cnt_fail ELSE 0 END) AS BIGINT) AS pay_fail_s,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.pf_l - 1) AND DATE '2026-03-31' THEN p.recharge_cnt_total ELSE 0 END) AS BIGINT) AS pay_attempt_l,
  CAST(sum(CASE WHEN p.biz_date BETWEEN DATE '2026-03-31' - (t.pf_l - 1) AND DATE '2026-03-31' THEN p.recharge_cnt_fail ELSE 0 END) AS BIGINT) AS pay_fail_l
FROM user_profile_daily p CROSS JOIN resolve_thresholds t GROUP BY p.user_id
