-- Every distinct raw channel of the exports with its standard channel and row count.
SELECT r.raw_channel, CASE WHEN m.raw_channel IS NOT NULL THEN m.std_channel ELSE r.raw_channel END AS std_channel,
  m.raw_channel IS NOT NULL AS mapped, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT channel_raw AS raw_channel FROM user_exports
      UNION ALL SELECT channel_source FROM deposit_exports
      UNION ALL SELECT channel_source FROM bet_exports) r
LEFT JOIN channel_map m ON m.raw_channel = r.raw_channel
GROUP BY r.raw_channel, m.raw_channel, m.std_channel
