-- uses: _ticket_batch
SELECT file_name, row_pos, CASE WHEN raw_identifier <> '' THEN raw_identifier END AS raw_identifier,
       support_category, agent_name, date_of_call, call_status, call_type, type_of_customer,
       raw_duration AS duration, raw_work_time AS work_time, ticket_status,
       raw_resolved AS resolved_in_first_contact, resolution_category, raw_rating AS rating
FROM scan WHERE ticket_identifier IS NULL AND file_number > (SELECT m FROM mark)
