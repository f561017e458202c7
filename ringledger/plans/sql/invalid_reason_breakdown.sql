-- uses: _current_versions
WITH invalid AS (SELECT * FROM current_versions WHERE is_valid_data = 0),
counts AS (
    SELECT 'agent_id' AS attribute, count(*) FILTER (WHERE agent_id IS NULL) AS missing FROM invalid
    UNION ALL SELECT 'interaction_date', count(*) FILTER (WHERE interaction_date IS NULL) FROM invalid
    UNION ALL SELECT 'support_area_id', count(*) FILTER (WHERE support_area_id IS NULL) FROM invalid
    UNION ALL SELECT 'interaction_status', count(*) FILTER (WHERE interaction_status IS NULL) FROM invalid
    UNION ALL SELECT 'interaction_type', count(*) FILTER (WHERE interaction_type IS NULL) FROM invalid
    UNION ALL SELECT 'customer_type_id', count(*) FILTER (WHERE customer_type_id IS NULL) FROM invalid
    UNION ALL SELECT 'handle_time', count(*) FILTER (WHERE handle_time IS NULL) FROM invalid
    UNION ALL SELECT 'work_time', count(*) FILTER (WHERE work_time IS NULL) FROM invalid
    UNION ALL SELECT 'first_contact_resolution', count(*) FILTER (WHERE first_contact_resolution IS NULL) FROM invalid
    UNION ALL SELECT 'query_status', count(*) FILTER (WHERE query_status IS NULL) FROM invalid
    UNION ALL SELECT 'solution_type', count(*) FILTER (WHERE solution_type IS NULL) FROM invalid
    UNION ALL SELECT 'customer_rating', count(*) FILTER (WHERE customer_rating IS NULL) FROM invalid
)
SELECT attribute, missing, missing / (SELECT count(*) FROM invalid) AS share FROM counts WHERE missing > 0
