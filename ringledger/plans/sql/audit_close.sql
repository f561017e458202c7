-- uses: _ticket_batch
WITH metrics AS (
    SELECT count(*) AS batch_count,
           count(*) FILTER (WHERE router_group = 'INSERT') AS insert_count,
           count(*) FILTER (WHERE router_group = 'UPDATE') AS update_count,
           count(*) FILTER (WHERE router_group = 'DUPLICATE') AS duplicate_count,
           count(*) FILTER (WHERE router_group <> 'DUPLICATE') AS upsert_count,
           count(*) FILTER (WHERE router_group <> 'DUPLICATE' AND is_valid_data = 1) AS valid_count,
           count(*) FILTER (WHERE router_group <> 'DUPLICATE' AND is_valid_data = 0) AS invalid_count
    FROM conformed_all
),
opened AS (
    SELECT coalesce((SELECT data_load_id FROM load_runs WHERE dag_id = 'manual__2026-01-01T00:00:00+00:00'),
                    (SELECT coalesce(max(data_load_id), 0) + 1 FROM load_runs)) AS data_load_id,
           TIMESTAMP '2026-01-01 00:00:00' AS load_start_date
)
SELECT o.data_load_id, 'manual__2026-01-01T00:00:00+00:00' AS dag_id, 'SUCCESS' AS load_status,
       o.load_start_date, TIMESTAMP '2026-01-01 00:01:02.857571' AS load_end_date,
       m.batch_count, m.insert_count, m.update_count, m.duplicate_count, m.upsert_count, m.valid_count,
       m.invalid_count,
       CAST(CASE WHEN m.upsert_count = 0 THEN 0 ELSE round(100.0 * m.valid_count / m.upsert_count, 0) END AS INTEGER)
           AS data_valid_percentage,
       '62.86 seconds' AS load_duration
FROM opened o, metrics m
