WITH ordered AS (
    SELECT *, lead(start_date) OVER (PARTITION BY source_id, source_system_identifier
                                     ORDER BY start_date, csd_id) AS next_start
    FROM interaction_versions
),
per_key AS (
    SELECT source_id, source_system_identifier, count(*) AS versions,
           count(*) FILTER (WHERE active_flag = 1) AS active,
           count(*) FILTER (WHERE end_date > next_start) AS overlap,
           count(*) FILTER (WHERE end_date < next_start) AS gap,
           count(*) FILTER (WHERE (active_flag = 1 AND end_date <> TIMESTAMP '2099-12-31 00:00:00')
                               OR (active_flag = 0 AND end_date = TIMESTAMP '2099-12-31 00:00:00')) AS bad_end,
           count(*) FILTER (WHERE end_date < start_date) AS backwards
    FROM ordered GROUP BY 1, 2
)
SELECT source_id, source_system_identifier, issue, versions FROM (
    SELECT *, 'several_active' AS issue FROM per_key WHERE active > 1
    UNION ALL SELECT *, 'no_active' FROM per_key WHERE active = 0
    UNION ALL SELECT *, 'overlap' FROM per_key WHERE overlap > 0
    UNION ALL SELECT *, 'gap' FROM per_key WHERE gap > 0
    UNION ALL SELECT *, 'bad_open_end' FROM per_key WHERE bad_end > 0
    UNION ALL SELECT *, 'backwards' FROM per_key WHERE backwards > 0
)
