WITH dims AS (
    SELECT 'support_area' AS dimension, source_id, support_area_name AS value FROM support_areas WHERE active_flag = 1
    UNION ALL SELECT 'agent', source_id, pseudo_code FROM agents WHERE active_flag = 1
    UNION ALL SELECT 'customer_type', source_id, customer_type_name FROM customer_types WHERE active_flag = 1
)
SELECT DISTINCT s.source_name, d.dimension, d.value FROM dims d JOIN feed_sources s USING (source_id)
