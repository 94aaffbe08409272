-- Players and lifetime paid deposits per standard channel and state at D.
SELECT CASE WHEN m.raw_channel IS NOT NULL THEN m.std_channel ELSE o.channel_raw END AS std_channel, o.state_4,
  CAST(count(*) AS BIGINT) AS players,
  CAST(sum(CAST(coalesce(o.total_recharge_amount, 0) AS DECIMAL(38,6))) AS DOUBLE) AS paid_total
FROM user_overview o LEFT JOIN channel_map m ON m.raw_channel = o.channel_raw
GROUP BY 1, 2
