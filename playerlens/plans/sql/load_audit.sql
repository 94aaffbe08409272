-- Every file of the ledger or a raw table: rows recorded, rows stored, and what that says.
SELECT coalesce(l.dt, r.dt) AS dt, coalesce(l.source, r.source) AS source, coalesce(l.hash, r.hash) AS hash,
  l.n AS ledger_rows, coalesce(r.n, 0) AS raw_rows,
  CASE WHEN l.hash IS NULL THEN 'unrecorded' WHEN l.n IS NULL THEN 'uncounted' WHEN l.n = coalesce(r.n, 0) THEN 'ok'
    WHEN r.n IS NULL THEN 'lost' WHEN r.n < l.n THEN 'partial' ELSE 'excess' END AS status
FROM (SELECT dt, source, hash, max(rows) AS n FROM file_ledger GROUP BY ALL) l
FULL JOIN (
  SELECT dt, source, file_hash AS hash, count(*) AS n FROM (
    SELECT dt, file_hash, 'user' AS source FROM user_exports
    UNION ALL SELECT dt, file_hash, 'recharge' FROM deposit_exports
    UNION ALL SELECT dt, file_hash, 'withdraw' FROM withdraw_exports
    UNION ALL SELECT dt, file_hash, 'bet' FROM bet_exports
    UNION ALL SELECT dt, file_hash, 'bonus' FROM bonus_exports) GROUP BY ALL
) r ON l.dt = r.dt AND l.source = r.source AND l.hash = r.hash
