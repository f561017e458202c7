WITH found(table_name, rule, column_name, row_key, violations) AS (
    SELECT 'feed_sources', 'pk', 'source_id', CAST(source_id AS VARCHAR), count(*) FROM feed_sources GROUP BY source_id HAVING source_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'feed_sources', 'unique', 'source_name', CAST(source_name AS VARCHAR), count(*) FROM feed_sources WHERE source_name IS NOT NULL GROUP BY source_name HAVING count(*) > 1
    UNION ALL SELECT 'feed_sources', 'not_null', 'source_id', CAST(source_id AS VARCHAR), count(*) FROM feed_sources WHERE source_id IS NULL GROUP BY 4
    UNION ALL SELECT 'feed_sources', 'not_null', 'source_name', CAST(source_id AS VARCHAR), count(*) FROM feed_sources WHERE source_name IS NULL GROUP BY 4
    UNION ALL SELECT 'feed_sources', 'not_null', 'source_file_type', CAST(source_id AS VARCHAR), count(*) FROM feed_sources WHERE source_file_type IS NULL GROUP BY 4
    UNION ALL SELECT 'feed_sources', 'not_null', 'dataload_strategy', CAST(source_id AS VARCHAR), count(*) FROM feed_sources WHERE dataload_strategy IS NULL GROUP BY 4
    UNION ALL SELECT 'feed_sources', 'not_null', 'active_flag', CAST(source_id AS VARCHAR), count(*) FROM feed_sources WHERE active_flag IS NULL GROUP BY 4
    UNION ALL SELECT 'feed_sources', 'not_null', 'start_date', CAST(source_id AS VARCHAR), count(*) FROM feed_sources WHERE start_date IS NULL GROUP BY 4
    UNION ALL SELECT 'feed_sources', 'not_null', 'end_date', CAST(source_id AS VARCHAR), count(*) FROM feed_sources WHERE end_date IS NULL GROUP BY 4
    UNION ALL SELECT 'feed_sources', 'length', 'source_name', CAST(source_id AS VARCHAR), count(*) FROM feed_sources WHERE length(source_name) > 255 GROUP BY 4
    UNION ALL SELECT 'feed_sources', 'length', 'source_file_type', CAST(source_id AS VARCHAR), count(*) FROM feed_sources WHERE length(source_file_type) > 255 GROUP BY 4
    UNION ALL SELECT 'feed_sources', 'length', 'dataload_strategy', CAST(source_id AS VARCHAR), count(*) FROM feed_sources WHERE length(dataload_strategy) > 255 GROUP BY 4
    UNION ALL SELECT 'support_areas', 'pk', 'support_area_id', CAST(support_area_id AS VARCHAR), count(*) FROM support_areas GROUP BY support_area_id HAVING support_area_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'support_areas', 'not_null', 'support_area_id', CAST(support_area_id AS VARCHAR), count(*) FROM support_areas WHERE support_area_id IS NULL GROUP BY 4
    UNION ALL SELECT 'support_areas', 'not_null', 'support_area_name', CAST(support_area_id AS VARCHAR), count(*) FROM support_areas WHERE support_area_name IS NULL GROUP BY 4
    UNION ALL SELECT 'support_areas', 'not_null', 'source_id', CAST(support_area_id AS VARCHAR), count(*) FROM support_areas WHERE source_id IS NULL GROUP BY 4
    UNION ALL SELECT 'support_areas', 'not_null', 'active_flag', CAST(support_area_id AS VARCHAR), count(*) FROM support_areas WHERE active_flag IS NULL GROUP BY 4
    UNION ALL SELECT 'support_areas', 'not_null', 'start_date', CAST(support_area_id AS VARCHAR), count(*) FROM support_areas WHERE start_date IS NULL GROUP BY 4
    UNION ALL SELECT 'support_areas', 'not_null', 'end_date', CAST(support_area_id AS VARCHAR), count(*) FROM support_areas WHERE end_date IS NULL GROUP BY 4
    UNION ALL SELECT 'support_areas', 'length', 'support_area_name', CAST(support_area_id AS VARCHAR), count(*) FROM support_areas WHERE length(support_area_name) > 255 GROUP BY 4
    UNION ALL SELECT 'support_areas', 'fk', 'source_id', CAST(support_area_id AS VARCHAR), count(*) FROM support_areas WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY 4
    UNION ALL SELECT 'customer_types', 'pk', 'customer_type_id', CAST(customer_type_id AS VARCHAR), count(*) FROM customer_types GROUP BY customer_type_id HAVING customer_type_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'customer_types', 'not_null', 'customer_type_id', CAST(customer_type_id AS VARCHAR), count(*) FROM customer_types WHERE customer_type_id IS NULL GROUP BY 4
    UNION ALL SELECT 'customer_types', 'not_null', 'customer_type_name', CAST(customer_type_id AS VARCHAR), count(*) FROM customer_types WHERE customer_type_name IS NULL GROUP BY 4
    UNION ALL SELECT 'customer_types', 'not_null', 'source_id', CAST(customer_type_id AS VARCHAR), count(*) FROM customer_types WHERE source_id IS NULL GROUP BY 4
    UNION ALL SELECT 'customer_types', 'not_null', 'active_flag', CAST(customer_type_id AS VARCHAR), count(*) FROM customer_types WHERE active_flag IS NULL GROUP BY 4
    UNION ALL SELECT 'customer_types', 'not_null', 'start_date', CAST(customer_type_id AS VARCHAR), count(*) FROM customer_types WHERE start_date IS NULL GROUP BY 4
    UNION ALL SELECT 'customer_types', 'not_null', 'end_date', CAST(customer_type_id AS VARCHAR), count(*) FROM customer_types WHERE end_date IS NULL GROUP BY 4
    UNION ALL SELECT 'customer_types', 'length', 'customer_type_name', CAST(customer_type_id AS VARCHAR), count(*) FROM customer_types WHERE length(customer_type_name) > 255 GROUP BY 4
    UNION ALL SELECT 'customer_types', 'fk', 'source_id', CAST(customer_type_id AS VARCHAR), count(*) FROM customer_types WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY 4
    UNION ALL SELECT 'agents', 'pk', 'agent_id', CAST(agent_id AS VARCHAR), count(*) FROM agents GROUP BY agent_id HAVING agent_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'agents', 'unique', 'pseudo_code', CAST(pseudo_code AS VARCHAR), count(*) FROM agents WHERE pseudo_code IS NOT NULL GROUP BY pseudo_code HAVING count(*) > 1
    UNION ALL SELECT 'agents', 'not_null', 'agent_id', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE agent_id IS NULL GROUP BY 4
    UNION ALL SELECT 'agents', 'not_null', 'first_name', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE first_name IS NULL GROUP BY 4
    UNION ALL SELECT 'agents', 'not_null', 'last_name', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE last_name IS NULL GROUP BY 4
    UNION ALL SELECT 'agents', 'not_null', 'pseudo_code', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE pseudo_code IS NULL GROUP BY 4
    UNION ALL SELECT 'agents', 'not_null', 'source_id', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE source_id IS NULL GROUP BY 4
    UNION ALL SELECT 'agents', 'not_null', 'active_flag', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE active_flag IS NULL GROUP BY 4
    UNION ALL SELECT 'agents', 'not_null', 'start_date', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE start_date IS NULL GROUP BY 4
    UNION ALL SELECT 'agents', 'not_null', 'end_date', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE end_date IS NULL GROUP BY 4
    UNION ALL SELECT 'agents', 'length', 'first_name', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE length(first_name) > 255 GROUP BY 4
    UNION ALL SELECT 'agents', 'length', 'middle_name', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE length(middle_name) > 255 GROUP BY 4
    UNION ALL SELECT 'agents', 'length', 'last_name', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE length(last_name) > 255 GROUP BY 4
    UNION ALL SELECT 'agents', 'length', 'pseudo_code', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE length(pseudo_code) > 255 GROUP BY 4
    UNION ALL SELECT 'agents', 'fk', 'source_id', CAST(agent_id AS VARCHAR), count(*) FROM agents WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY 4
    UNION ALL SELECT 'load_runs', 'pk', 'data_load_id', CAST(data_load_id AS VARCHAR), count(*) FROM load_runs GROUP BY data_load_id HAVING data_load_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'load_runs', 'unique', 'dag_id', CAST(dag_id AS VARCHAR), count(*) FROM load_runs WHERE dag_id IS NOT NULL GROUP BY dag_id HAVING count(*) > 1
    UNION ALL SELECT 'load_runs', 'not_null', 'data_load_id', CAST(data_load_id AS VARCHAR), count(*) FROM load_runs WHERE data_load_id IS NULL GROUP BY 4
    UNION ALL SELECT 'load_runs', 'not_null', 'load_status', CAST(data_load_id AS VARCHAR), count(*) FROM load_runs WHERE load_status IS NULL GROUP BY 4
    UNION ALL SELECT 'load_runs', 'not_null', 'load_start_date', CAST(data_load_id AS VARCHAR), count(*) FROM load_runs WHERE load_start_date IS NULL GROUP BY 4
    UNION ALL SELECT 'load_runs', 'length', 'dag_id', CAST(data_load_id AS VARCHAR), count(*) FROM load_runs WHERE length(dag_id) > 255 GROUP BY 4
    UNION ALL SELECT 'load_runs', 'length', 'load_status', CAST(data_load_id AS VARCHAR), count(*) FROM load_runs WHERE length(load_status) > 255 GROUP BY 4
    UNION ALL SELECT 'load_runs', 'length', 'load_duration', CAST(data_load_id AS VARCHAR), count(*) FROM load_runs WHERE length(load_duration) > 255 GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'pk', 'csd_id', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions GROUP BY csd_id HAVING csd_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'interaction_versions', 'not_null', 'csd_id', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE csd_id IS NULL GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'not_null', 'source_id', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE source_id IS NULL GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'not_null', 'source_system_identifier', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE source_system_identifier IS NULL GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'not_null', 'source_hash_key', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE source_hash_key IS NULL GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'not_null', 'data_load_id', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE data_load_id IS NULL GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'not_null', 'is_valid_data', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE is_valid_data IS NULL GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'not_null', 'active_flag', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE active_flag IS NULL GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'not_null', 'start_date', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE start_date IS NULL GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'not_null', 'end_date', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE end_date IS NULL GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'length', 'source_system_identifier', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE length(source_system_identifier) > 255 GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'length', 'interaction_status', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE length(interaction_status) > 255 GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'length', 'interaction_type', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE length(interaction_type) > 255 GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'length', 'query_status', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE length(query_status) > 255 GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'length', 'solution_type', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE length(solution_type) > 255 GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'length', 'source_hash_key', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE length(source_hash_key) > 255 GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'fk', 'source_id', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'fk', 'agent_id', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL) GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'fk', 'support_area_id', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE support_area_id IS NOT NULL AND support_area_id NOT IN (SELECT support_area_id FROM support_areas WHERE support_area_id IS NOT NULL) GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'fk', 'customer_type_id', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE customer_type_id IS NOT NULL AND customer_type_id NOT IN (SELECT customer_type_id FROM customer_types WHERE customer_type_id IS NOT NULL) GROUP BY 4
    UNION ALL SELECT 'interaction_versions', 'fk', 'data_load_id', CAST(csd_id AS VARCHAR), count(*) FROM interaction_versions WHERE data_load_id IS NOT NULL AND data_load_id NOT IN (SELECT data_load_id FROM load_runs WHERE data_load_id IS NOT NULL) GROUP BY 4
)
SELECT table_name, rule, column_name, row_key, violations FROM found
