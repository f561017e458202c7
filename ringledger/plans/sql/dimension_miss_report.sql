-- uses: _ticket_batch
WITH new_feed AS (SELECT * FROM feed_lines WHERE file_number > (SELECT m FROM mark)),
sent AS (
    SELECT 'agent' AS dimension, agent_name AS value FROM new_feed WHERE agent_name IS NOT NULL
    UNION ALL SELECT 'support_area', support_category FROM new_feed WHERE support_category IS NOT NULL
    UNION ALL SELECT 'customer_type', type_of_customer FROM new_feed WHERE type_of_customer IS NOT NULL
),
dims AS (
    SELECT 'agent' AS dimension, pseudo_code AS name, source_id, active_flag FROM agents
    UNION ALL SELECT 'support_area', support_area_name, source_id, active_flag FROM support_areas
    UNION ALL SELECT 'customer_type', customer_type_name, source_id, active_flag FROM customer_types
)
SELECT s.dimension, s.value, count(*) AS line_count,
       EXISTS (SELECT 1 FROM dims d WHERE d.dimension = s.dimension AND d.name = s.value
               AND ((d.active_flag = 1 AND d.source_id <> 3) OR (d.active_flag <> 1 AND d.source_id = 3)))
           AS known_elsewhere
FROM sent s
WHERE NOT EXISTS (SELECT 1 FROM dims d WHERE d.dimension = s.dimension AND d.name = s.value
                  AND d.active_flag = 1 AND d.source_id = 3)
GROUP BY s.dimension, s.value
