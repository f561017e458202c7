SELECT * EXCLUDE (following) REPLACE (CAST(following IS NULL AS INTEGER) AS active_flag, coalesce(following, TIMESTAMP '2099-12-31 00:00:00') AS end_date)
FROM (SELECT *, lead(start_date) OVER (PARTITION BY source_id, source_system_identifier ORDER BY start_date, csd_id) AS following
      FROM interaction_versions)
