-- uses: _collection
SELECT _id, serial_number, record_id, interaction_id, support_category, agent_pseudo_name, contact_date,
       interaction_status, interaction_type, type_of_customer, interaction_duration, total_time,
       status_of_customer_incident, resolved_in_first_contact, solution_type, rating, written_at
FROM collection
