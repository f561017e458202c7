WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, source_system_identifier ORDER BY start_date, csd_id) AS n
    FROM interaction_versions
),
tickets AS (
    SELECT source_id, source_system_identifier, max(n) AS last_n, min(n) FILTER (query_status = 'RESOLVED') AS resolved_n
    FROM versions GROUP BY 1, 2
),
facts AS (
    SELECT l.support_area_id, t.resolved_n, epoch(r.start_date) - epoch(f.start_date) AS seconds,
           EXISTS (SELECT 1 FROM versions v WHERE v.source_id = t.source_id AND v.source_system_identifier = t.source_system_identifier
                   AND v.n > t.resolved_n AND v.query_status <> 'RESOLVED') AS reopened
    FROM tickets t
    JOIN versions l ON l.source_id = t.source_id AND l.source_system_identifier = t.source_system_identifier AND l.n = t.last_n
    JOIN versions f ON f.source_id = t.source_id AND f.source_system_identifier = t.source_system_identifier AND f.n = 1
    LEFT JOIN versions r ON r.source_id = t.source_id AND r.source_system_identifier = t.source_system_identifier AND r.n = t.resolved_n
)
SELECT support_area_id, (SELECT max(support_area_name) FROM support_areas a WHERE a.support_area_id = facts.support_area_id) AS support_area_name,
       count(*) AS tickets, count(resolved_n) AS resolved_tickets, count(*) FILTER (reopened) AS reopened_tickets,
       avg(seconds) AS avg_seconds_to_resolve
FROM facts GROUP BY support_area_id
