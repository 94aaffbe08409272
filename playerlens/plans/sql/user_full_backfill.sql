-- Current records of players registered in the default range.
SELECT * FROM fact_user WHERE CAST(register_time AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
