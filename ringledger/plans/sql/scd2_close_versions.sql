-- uses: _ticket_batch
SELECT v.csd_id, v.source_system_identifier, 0 AS active_flag, v.start_date,
       TIMESTAMP '2026-01-01 00:00:00' AS end_date
FROM interaction_versions v
WHERE v.source_id = 3 AND v.active_flag = 1
  AND v.source_system_identifier IN (SELECT source_system_identifier FROM routed WHERE router_group = 'UPDATE')
