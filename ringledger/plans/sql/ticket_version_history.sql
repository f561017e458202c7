SELECT csd_id, source_system_identifier,
       CAST(row_number() OVER w AS INTEGER) AS version_number,
       CAST(count(*) OVER (PARTITION BY source_id, source_system_identifier) AS INTEGER) AS versions,
       start_date, end_date,
       end_date = TIMESTAMP '2099-12-31 00:00:00' AS open,
       CASE WHEN end_date <> TIMESTAMP '2099-12-31 00:00:00'
            THEN CAST(trunc(epoch(end_date - start_date)) AS BIGINT) END AS valid_seconds,
       CASE WHEN row_number() OVER w = 1 THEN true
            ELSE source_hash_key IS DISTINCT FROM lag(source_hash_key) OVER w END AS hash_changed
FROM interaction_versions
WINDOW w AS (PARTITION BY source_id, source_system_identifier ORDER BY start_date, csd_id)
