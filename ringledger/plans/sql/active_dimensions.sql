SELECT 'support_area' AS dimension, source_id, support_area_id AS id, support_area_name AS name
FROM support_areas WHERE active_flag = 1
UNION ALL SELECT 'customer_type', source_id, customer_type_id, customer_type_name FROM customer_types WHERE active_flag = 1
UNION ALL SELECT 'agent', source_id, agent_id, pseudo_code FROM agents WHERE active_flag = 1
