-- Topic messages as text: one row per (topic, partition, offset), the RECORD shape checked by a
-- pattern (a sequence of simple child elements), each child's text with entities decoded
-- ('' for an empty element, NULL for a missing one), and the archive keys.
decoded AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
           decode(value) AS payload
    FROM xml_messages
),
elements AS (
    SELECT *,
        coalesce(regexp_full_match(payload, '\s*<RECORD>(<[A-Za-z_]+>[^<>]*</[A-Za-z_]+>|<[A-Za-z_]+\s*/>)*</RECORD>\s*'), false) AS well_formed,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<SERIAL_NUMBER\s*/>') THEN '' WHEN regexp_matches(payload, '<SERIAL_NUMBER>') THEN regexp_extract(payload, '<SERIAL_NUMBER>([^<]*)</SERIAL_NUMBER>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS serial_number_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<SUPPORT_IDENTIFIER\s*/>') THEN '' WHEN regexp_matches(payload, '<SUPPORT_IDENTIFIER>') THEN regexp_extract(payload, '<SUPPORT_IDENTIFIER>([^<]*)</SUPPORT_IDENTIFIER>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS support_identifier_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<CONTACT_REGARDING\s*/>') THEN '' WHEN regexp_matches(payload, '<CONTACT_REGARDING>') THEN regexp_extract(payload, '<CONTACT_REGARDING>([^<]*)</CONTACT_REGARDING>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS contact_regarding_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<AGENT_CODE\s*/>') THEN '' WHEN regexp_matches(payload, '<AGENT_CODE>') THEN regexp_extract(payload, '<AGENT_CODE>([^<]*)</AGENT_CODE>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS agent_code_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<DATE_OF_INTERACTION\s*/>') THEN '' WHEN regexp_matches(payload, '<DATE_OF_INTERACTION>') THEN regexp_extract(payload, '<DATE_OF_INTERACTION>([^<]*)</DATE_OF_INTERACTION>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS date_of_interaction_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<STATUS_OF_INTERACTION\s*/>') THEN '' WHEN regexp_matches(payload, '<STATUS_OF_INTERACTION>') THEN regexp_extract(payload, '<STATUS_OF_INTERACTION>([^<]*)</STATUS_OF_INTERACTION>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS status_of_interaction_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<TYPE_OF_INTERACTION\s*/>') THEN '' WHEN regexp_matches(payload, '<TYPE_OF_INTERACTION>') THEN regexp_extract(payload, '<TYPE_OF_INTERACTION>([^<]*)</TYPE_OF_INTERACTION>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS type_of_interaction_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<CUSTOMER_TYPE\s*/>') THEN '' WHEN regexp_matches(payload, '<CUSTOMER_TYPE>') THEN regexp_extract(payload, '<CUSTOMER_TYPE>([^<]*)</CUSTOMER_TYPE>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS customer_type_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<CONTACT_DURATION\s*/>') THEN '' WHEN regexp_matches(payload, '<CONTACT_DURATION>') THEN regexp_extract(payload, '<CONTACT_DURATION>([^<]*)</CONTACT_DURATION>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS contact_duration_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<AFTER_CONTACT_WORK_TIME\s*/>') THEN '' WHEN regexp_matches(payload, '<AFTER_CONTACT_WORK_TIME>') THEN regexp_extract(payload, '<AFTER_CONTACT_WORK_TIME>([^<]*)</AFTER_CONTACT_WORK_TIME>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS after_contact_work_time_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<INCIDENT_STATUS\s*/>') THEN '' WHEN regexp_matches(payload, '<INCIDENT_STATUS>') THEN regexp_extract(payload, '<INCIDENT_STATUS>([^<]*)</INCIDENT_STATUS>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS incident_status_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<FIRST_CONTACT_SOLVE\s*/>') THEN '' WHEN regexp_matches(payload, '<FIRST_CONTACT_SOLVE>') THEN regexp_extract(payload, '<FIRST_CONTACT_SOLVE>([^<]*)</FIRST_CONTACT_SOLVE>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS first_contact_solve_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<TYPE_OF_RESOLUTION\s*/>') THEN '' WHEN regexp_matches(payload, '<TYPE_OF_RESOLUTION>') THEN regexp_extract(payload, '<TYPE_OF_RESOLUTION>([^<]*)</TYPE_OF_RESOLUTION>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS type_of_resolution_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<SUPPORT_RATING\s*/>') THEN '' WHEN regexp_matches(payload, '<SUPPORT_RATING>') THEN regexp_extract(payload, '<SUPPORT_RATING>([^<]*)</SUPPORT_RATING>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS support_rating_text,
        replace(replace(replace(replace(replace(CASE WHEN regexp_matches(payload, '<TIME_STAMP\s*/>') THEN '' WHEN regexp_matches(payload, '<TIME_STAMP>') THEN regexp_extract(payload, '<TIME_STAMP>([^<]*)</TIME_STAMP>', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS time_stamp_text
    FROM decoded
),
keyed AS (
    SELECT *,
        CASE WHEN serial_number_text = '' THEN 0
             WHEN regexp_full_match(serial_number_text, '-?[0-9]+') THEN TRY_CAST(serial_number_text AS BIGINT) END AS serial_value,
        CASE WHEN support_identifier_text = '' THEN 0
             WHEN regexp_full_match(support_identifier_text, '-?[0-9]+') THEN TRY_CAST(support_identifier_text AS BIGINT) END AS ident_value
    FROM elements
),
messages AS (
    SELECT *,
        CASE WHEN well_formed AND serial_value IS NOT NULL AND ident_value IS NOT NULL THEN serial_value END AS archive_id,
        CASE WHEN well_formed AND serial_value IS NOT NULL AND ident_value IS NOT NULL THEN ident_value END AS stream_record_id,
        CASE WHEN NOT well_formed THEN 'malformed'
             WHEN serial_number_text IS NULL OR support_identifier_text IS NULL THEN 'missing_element'
             WHEN serial_value IS NULL OR ident_value IS NULL THEN 'not_integer' END AS reason
    FROM keyed
),
archive AS (
    SELECT *, payload AS streaming_data FROM messages
    WHERE archive_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY archive_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
