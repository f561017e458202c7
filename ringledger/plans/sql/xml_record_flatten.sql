-- uses: _messages
SELECT "partition", "offset", archive_id, stream_record_id,
       nullif(contact_regarding_text, '') AS contact_regarding,
       nullif(agent_code_text, '') AS agent_code,
       CASE WHEN regexp_full_match(date_of_interaction_text, '[0-9]{14}')
            THEN try_strptime(date_of_interaction_text, '%Y%m%d%H%M%S') END AS date_of_interaction,
       nullif(status_of_interaction_text, '') AS status_of_interaction,
       nullif(type_of_interaction_text, '') AS type_of_interaction,
       nullif(customer_type_text, '') AS customer_type,
       CASE WHEN regexp_full_match(contact_duration_text, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(CAST(split_part(contact_duration_text, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(contact_duration_text, ':', 2) AS BIGINT) * 60
                 + CAST(split_part(contact_duration_text, ':', 3) AS BIGINT) AS INTEGER) END AS contact_duration,
       CASE WHEN regexp_full_match(after_contact_work_time_text, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(CAST(split_part(after_contact_work_time_text, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(after_contact_work_time_text, ':', 2) AS BIGINT) * 60
                 + CAST(split_part(after_contact_work_time_text, ':', 3) AS BIGINT) AS INTEGER) END AS after_contact_work_time,
       nullif(incident_status_text, '') AS incident_status,
       CASE first_contact_solve_text WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS first_contact_solve,
       nullif(type_of_resolution_text, '') AS type_of_resolution,
       CASE WHEN regexp_full_match(support_rating_text, '[0-9]+') THEN TRY_CAST(support_rating_text AS INTEGER) END
           AS support_rating,
       CASE WHEN regexp_full_match(time_stamp_text, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(time_stamp_text, '%Y/%m/%d %H:%M:%S') END AS time_stamp
FROM messages WHERE archive_id IS NOT NULL
