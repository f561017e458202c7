SELECT * FROM interaction_versions
WHERE start_date <= TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00' < end_date
QUALIFY row_number() OVER (PARTITION BY source_id, source_system_identifier ORDER BY csd_id DESC) = 1
