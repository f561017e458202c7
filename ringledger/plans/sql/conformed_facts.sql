-- uses: _ticket_batch
SELECT source_id, source_system_identifier, agent_id, interaction_date, support_area_id, interaction_status,
       interaction_type, customer_type_id, handle_time, work_time, first_contact_resolution, query_status,
       solution_type, customer_rating, source_hash_key, is_valid_data, router_group, historic_csd_id
FROM conformed
