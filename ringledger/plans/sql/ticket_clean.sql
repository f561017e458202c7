-- uses: _ticket_batch
SELECT file_number, file_name, row_pos, ticket_identifier, support_category, agent_name, date_of_call,
       call_status, call_type, type_of_customer, duration, work_time, ticket_status,
       resolved_in_first_contact, resolution_category, rating, interaction_date, customer_rating
FROM cleaned
