-- uses: _messages
SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS messages, count(*) FILTER (archive_id IS NULL) AS rejected,
       count(*) FILTER (archive_id IS NOT NULL AND status_of_interaction_text = 'CUSTOMER DROPPED') AS dropped,
       avg(CASE WHEN archive_id IS NOT NULL AND regexp_full_match(contact_duration_text, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
                THEN CAST(split_part(contact_duration_text, ':', 1) AS BIGINT) * 3600 + CAST(split_part(contact_duration_text, ':', 2) AS BIGINT) * 60
                     + CAST(split_part(contact_duration_text, ':', 3) AS BIGINT) END) AS avg_contact_duration
FROM messages GROUP BY 1
