-- uses: _collection
SELECT record_id, _id, serial_number, count(*) OVER (PARTITION BY record_id) AS revisions, support_category,
       agent_pseudo_name, contact_date, interaction_status, interaction_type, type_of_customer,
       interaction_duration, total_time, status_of_customer_incident, resolved_in_first_contact,
       solution_type, rating
FROM collection
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY serial_number DESC) = 1
