-- Every non-NULL state is one of the seven known states.
SELECT 'label_domain' AS "check", 'block' AS severity, CAST(n AS VARCHAR) AS observed, n = 0 AS passed FROM (
  SELECT count(*) FILTER (WHERE state_4 IS NOT NULL AND state_4 NOT IN
    ('inactive', 'deposit_only', 'play_only', 'healthy', 'lost', 'high_risk', 'slowing')) AS n FROM user_state_engine)
