-- Versions, distinct statuses, first and kept status per deposit order.
SELECT s.order_id, CAST(count(*) AS BIGINT) AS n_versions, CAST(count(DISTINCT s.status_raw) AS BIGINT) AS n_statuses,
  arg_min(s.status_raw, struct_pack(t := s.ingested_at, h := s.file_hash)) AS first_status,
  any_value(f.status_raw) AS last_status
FROM stage_recharge s JOIN fact_recharge f ON f.order_id = s.order_id
WHERE s.order_id <> ''
GROUP BY s.order_id
