-- uses: _ticket_batch, _messages, _collection
WITH profile AS (
    SELECT 'CSV' AS feed, 'ticket_identifier' AS field, count(*) AS records, count(*) FILTER (WHERE ticket_identifier IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'support_category' AS field, count(*) AS records, count(*) FILTER (WHERE support_category IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'agent_name' AS field, count(*) AS records, count(*) FILTER (WHERE agent_name IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'date_of_call' AS field, count(*) AS records, count(*) FILTER (WHERE date_of_call IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'call_status' AS field, count(*) AS records, count(*) FILTER (WHERE call_status IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'call_type' AS field, count(*) AS records, count(*) FILTER (WHERE call_type IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'type_of_customer' AS field, count(*) AS records, count(*) FILTER (WHERE type_of_customer IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'duration' AS field, count(*) AS records, count(*) FILTER (WHERE duration IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'work_time' AS field, count(*) AS records, count(*) FILTER (WHERE work_time IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'ticket_status' AS field, count(*) AS records, count(*) FILTER (WHERE ticket_status IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'resolved_in_first_contact' AS field, count(*) AS records, count(*) FILTER (WHERE resolved_in_first_contact IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'resolution_category' AS field, count(*) AS records, count(*) FILTER (WHERE resolution_category IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'CSV' AS feed, 'rating' AS field, count(*) AS records, count(*) FILTER (WHERE rating IS NULL) AS missing FROM feed_lines
    UNION ALL SELECT 'JSON', 'serial_number', count(*), count(*) FILTER (WHERE serial_number IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'record_id', count(*), count(*) FILTER (WHERE record_id IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'interaction_id', count(*), count(*) FILTER (WHERE interaction_id IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'support_category', count(*), count(*) FILTER (WHERE support_category IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'agent_pseudo_name', count(*), count(*) FILTER (WHERE agent_pseudo_name IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'contact_date', count(*), count(*) FILTER (WHERE contact_date IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'interaction_status', count(*), count(*) FILTER (WHERE interaction_status IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'interaction_type', count(*), count(*) FILTER (WHERE interaction_type IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'type_of_customer', count(*), count(*) FILTER (WHERE type_of_customer IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'interaction_duration', count(*), count(*) FILTER (WHERE interaction_duration IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'total_time', count(*), count(*) FILTER (WHERE total_time IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'status_of_customer_incident', count(*), count(*) FILTER (WHERE status_of_customer_incident IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'resolved_in_first_contact', count(*), count(*) FILTER (WHERE resolved_in_first_contact IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'solution_type', count(*), count(*) FILTER (WHERE solution_type IS NULL) FROM collection
    UNION ALL SELECT 'JSON', 'rating', count(*), count(*) FILTER (WHERE rating IS NULL) FROM collection
    UNION ALL SELECT 'XML', 'serial_number', count(*), count(*) FILTER (WHERE serial_number_text IS NULL OR serial_number_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'support_identifier', count(*), count(*) FILTER (WHERE support_identifier_text IS NULL OR support_identifier_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'contact_regarding', count(*), count(*) FILTER (WHERE contact_regarding_text IS NULL OR contact_regarding_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'agent_code', count(*), count(*) FILTER (WHERE agent_code_text IS NULL OR agent_code_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'date_of_interaction', count(*), count(*) FILTER (WHERE date_of_interaction_text IS NULL OR date_of_interaction_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'status_of_interaction', count(*), count(*) FILTER (WHERE status_of_interaction_text IS NULL OR status_of_interaction_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'type_of_interaction', count(*), count(*) FILTER (WHERE type_of_interaction_text IS NULL OR type_of_interaction_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'customer_type', count(*), count(*) FILTER (WHERE customer_type_text IS NULL OR customer_type_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'contact_duration', count(*), count(*) FILTER (WHERE contact_duration_text IS NULL OR contact_duration_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'after_contact_work_time', count(*), count(*) FILTER (WHERE after_contact_work_time_text IS NULL OR after_contact_work_time_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'incident_status', count(*), count(*) FILTER (WHERE incident_status_text IS NULL OR incident_status_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'first_contact_solve', count(*), count(*) FILTER (WHERE first_contact_solve_text IS NULL OR first_contact_solve_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'type_of_resolution', count(*), count(*) FILTER (WHERE type_of_resolution_text IS NULL OR type_of_resolution_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'support_rating', count(*), count(*) FILTER (WHERE support_rating_text IS NULL OR support_rating_text = '') FROM messages WHERE archive_id IS NOT NULL
    UNION ALL SELECT 'XML', 'time_stamp', count(*), count(*) FILTER (WHERE time_stamp_text IS NULL OR time_stamp_text = '') FROM messages WHERE archive_id IS NOT NULL
)
SELECT feed, field, records, missing, CASE WHEN records > 0 THEN missing / records ELSE 0.0 END AS missing_share
FROM profile
