-- The fifteen daily measures per activity pair, 0 where a source is absent.
SELECT s.user_id, s.biz_date,
  coalesce(r.recharge_amt_success, 0.0) AS recharge_amt_success, coalesce(r.recharge_cnt_success, 0) AS recharge_cnt_success,
  coalesce(r.recharge_cnt_total, 0) AS recharge_cnt_total, coalesce(r.recharge_cnt_fail, 0) AS recharge_cnt_fail,
  coalesce(w.withdraw_amt_success, 0.0) AS withdraw_amt_success, coalesce(w.withdraw_cnt_total, 0) AS withdraw_cnt_total,
  coalesce(w.withdraw_cnt_success, 0) AS withdraw_cnt_success, coalesce(w.withdraw_cnt_fail, 0) AS withdraw_cnt_fail,
  coalesce(w.withdraw_cnt_reject, 0) AS withdraw_cnt_reject, coalesce(b.bet_cnt, 0) AS bet_cnt,
  coalesce(b.bet_amt, 0.0) AS bet_amt, coalesce(b.payout, 0.0) AS payout, coalesce(b.profit, 0.0) AS profit,
  coalesce(o.bonus_cnt, 0) AS bonus_cnt, coalesce(o.bonus_amt, 0.0) AS bonus_amt
FROM activity_spine s
LEFT JOIN recharge_daily r ON r.user_id = s.user_id AND r.biz_date = s.biz_date
LEFT JOIN withdraw_daily w ON w.user_id = s.user_id AND w.biz_date = s.biz_date
LEFT JOIN bet_daily b ON b.user_id = s.user_id AND b.biz_date = s.biz_date
LEFT JOIN bonus_daily o ON o.user_id = s.user_id AND o.biz_date = s.biz_date
