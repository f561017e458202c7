WITH run AS (SELECT 'manual__2026-01-01T00:00:00+00:00' AS run_id, TIMESTAMP '2026-01-01 00:00:00' AS t)
SELECT data_load_id, dag_id,
       CASE WHEN dag_id = (SELECT run_id FROM run) AND load_status <> 'SUCCESS' THEN 'RUNNING' ELSE load_status END AS load_status,
       CASE WHEN dag_id = (SELECT run_id FROM run) AND load_status <> 'SUCCESS' THEN (SELECT t FROM run) ELSE load_start_date END AS load_start_date,
       load_end_date, batch_count, insert_count, update_count, duplicate_count, upsert_count, valid_count,
       invalid_count, data_valid_percentage, load_duration
FROM load_runs
UNION ALL
SELECT (SELECT coalesce(max(data_load_id), 0) + 1 FROM load_runs), run_id, 'RUNNING', t,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM run WHERE NOT EXISTS (SELECT 1 FROM load_runs WHERE dag_id = (SELECT run_id FROM run))
