-- uses: _messages
WITH revisions AS (
    SELECT archive_id, stream_record_id, 'KESTREL - ' || stream_record_id AS source_system_identifier,
        (SELECT max(agent_id) FROM agents d WHERE d.source_id = 2 AND d.active_flag = 1 AND d.pseudo_code = agent_code_text) AS agent_id,
        CASE WHEN regexp_full_match(date_of_interaction_text, '[0-9]{14}')
             THEN try_strptime(date_of_interaction_text, '%Y%m%d%H%M%S') END AS interaction_date,
        (SELECT max(support_area_id) FROM support_areas d WHERE d.source_id = 2 AND d.active_flag = 1 AND d.support_area_name = contact_regarding_text) AS support_area_id,
        nullif(status_of_interaction_text, '') AS interaction_status, nullif(type_of_interaction_text, '') AS interaction_type,
        (SELECT max(customer_type_id) FROM customer_types d WHERE d.source_id = 2 AND d.active_flag = 1 AND d.customer_type_name = customer_type_text) AS customer_type_id,
        CASE WHEN regexp_full_match(contact_duration_text, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
             THEN TRY_CAST(CAST(split_part(contact_duration_text, ':', 1) AS BIGINT) * 3600 + CAST(split_part(contact_duration_text, ':', 2) AS BIGINT) * 60
                  + CAST(split_part(contact_duration_text, ':', 3) AS BIGINT) AS INTEGER) END AS handle_time,
        CASE WHEN regexp_full_match(after_contact_work_time_text, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
             THEN TRY_CAST(CAST(split_part(after_contact_work_time_text, ':', 1) AS BIGINT) * 3600 + CAST(split_part(after_contact_work_time_text, ':', 2) AS BIGINT) * 60
                  + CAST(split_part(after_contact_work_time_text, ':', 3) AS BIGINT) AS INTEGER) END AS work_time,
        CASE first_contact_solve_text WHEN 'TRUE' THEN 1 WHEN 'FALSE' THEN 0 END AS first_contact_resolution,
        nullif(incident_status_text, '') AS query_status, nullif(type_of_resolution_text, '') AS solution_type,
        CASE WHEN regexp_full_match(support_rating_text, '[1-5]') THEN CAST(support_rating_text AS INTEGER) END AS customer_rating,
        md5(concat_ws('||', coalesce(nullif(support_identifier_text, ''), 'NULL'),
            coalesce(nullif(contact_regarding_text, ''), 'NULL'),
            coalesce(nullif(agent_code_text, ''), 'NULL'),
            coalesce(nullif(date_of_interaction_text, ''), 'NULL'),
            coalesce(nullif(status_of_interaction_text, ''), 'NULL'),
            coalesce(nullif(type_of_interaction_text, ''), 'NULL'),
            coalesce(nullif(customer_type_text, ''), 'NULL'),
            coalesce(nullif(contact_duration_text, ''), 'NULL'),
            coalesce(nullif(after_contact_work_time_text, ''), 'NULL'),
            coalesce(nullif(incident_status_text, ''), 'NULL'),
            coalesce(nullif(first_contact_solve_text, ''), 'NULL'),
            coalesce(nullif(type_of_resolution_text, ''), 'NULL'),
            coalesce(nullif(support_rating_text, ''), 'NULL'))) AS source_hash_key,
        CASE WHEN regexp_full_match(time_stamp_text, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(time_stamp_text, '%Y/%m/%d %H:%M:%S') END AS time_stamp
    FROM archive WHERE stream_record_id <> 0
),
versions AS (
    SELECT *, max(time_stamp) OVER (PARTITION BY stream_record_id ORDER BY archive_id) AS start_date FROM revisions
    QUALIFY source_hash_key IS DISTINCT FROM lag(source_hash_key) OVER (PARTITION BY stream_record_id ORDER BY archive_id)
)
SELECT archive_id, source_system_identifier, agent_id, interaction_date, support_area_id, interaction_status, interaction_type, customer_type_id,
       handle_time, work_time, first_contact_resolution, query_status, solution_type, customer_rating, source_hash_key,
       CAST(agent_id IS NOT NULL AND interaction_date IS NOT NULL AND support_area_id IS NOT NULL AND interaction_status IS NOT NULL AND interaction_type IS NOT NULL AND customer_type_id IS NOT NULL
            AND handle_time IS NOT NULL AND work_time IS NOT NULL AND first_contact_resolution IS NOT NULL AND query_status IS NOT NULL AND solution_type IS NOT NULL AND customer_rating IS NOT NULL AS INTEGER) AS is_valid_data,
       CAST(lead(archive_id) OVER later IS NULL AS INTEGER) AS active_flag, start_date,
       CASE WHEN lead(archive_id) OVER later IS NULL THEN TIMESTAMP '2099-12-31 00:00:00' ELSE lead(start_date) OVER later END AS end_date
FROM versions WINDOW later AS (PARTITION BY stream_record_id ORDER BY archive_id)
