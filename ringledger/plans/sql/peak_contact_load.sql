-- uses: _current_versions
WITH busy AS (
    SELECT source_id, interaction_date AS began, interaction_date + to_seconds(handle_time + coalesce(work_time, 0)) AS ended
    FROM current_versions WHERE interaction_date IS NOT NULL AND handle_time + coalesce(work_time, 0) > 0
),
moments AS (
    SELECT source_id, moment, sum(begins) AS begins, sum(sum(change)) OVER (PARTITION BY source_id ORDER BY moment) AS running
    FROM (SELECT source_id, began AS moment, 1 AS change, 1 AS begins FROM busy UNION ALL SELECT source_id, ended, -1, 0 FROM busy)
    GROUP BY source_id, moment
)
SELECT source_id, CAST(moment AS DATE) AS contact_day, CAST(sum(begins) AS BIGINT) AS contacts, CAST(max(running) AS BIGINT) AS peak_contacts,
       arg_min(moment, (-running, moment)) AS peak_time
FROM moments WHERE begins > 0 GROUP BY ALL
