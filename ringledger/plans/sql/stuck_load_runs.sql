SELECT data_load_id, dag_id, load_start_date,
       CAST(floor(epoch(TIMESTAMP '2026-01-01 00:00:00' - load_start_date) / 60) AS BIGINT) AS minutes_running
FROM load_runs
WHERE load_status = 'RUNNING' AND load_start_date < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 MINUTE
