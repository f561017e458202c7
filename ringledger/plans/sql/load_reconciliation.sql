WITH ranked AS (
    SELECT data_load_id, row_number() OVER (PARTITION BY source_id, source_system_identifier
                                            ORDER BY start_date, csd_id) = 1 AS first
    FROM interaction_versions
),
per_load AS (
    SELECT data_load_id, count(*) AS versions_written, count(*) FILTER (WHERE first) AS first_versions
    FROM ranked GROUP BY 1
)
SELECT r.data_load_id, coalesce(p.versions_written, 0) AS versions_written,
       coalesce(p.first_versions, 0) AS first_versions,
       coalesce(p.versions_written, 0) - coalesce(p.first_versions, 0) AS later_versions,
       r.insert_count AS recorded_insert, r.update_count AS recorded_update,
       coalesce(r.insert_count = coalesce(p.first_versions, 0)
                AND r.update_count = coalesce(p.versions_written, 0) - coalesce(p.first_versions, 0), false) AS matches
FROM load_runs r LEFT JOIN per_load p USING (data_load_id)
WHERE r.load_status = 'SUCCESS'
