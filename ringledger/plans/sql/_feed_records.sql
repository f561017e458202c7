-- One latest-revision record per business id and source across the three feeds.
ticket_latest AS (
    SELECT * FROM cleaned WHERE ticket_identifier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_identifier
                               ORDER BY file_number DESC, row_pos DESC, file_name DESC) = 1
),
document_latest AS (
    SELECT * FROM collection
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY serial_number DESC) = 1
),
message_latest AS (
    SELECT * FROM archive WHERE stream_record_id <> 0
    QUALIFY row_number() OVER (PARTITION BY stream_record_id ORDER BY archive_id DESC) = 1
),
feed_records AS (
    SELECT CAST(3 AS BIGINT) AS source_id, CAST(interaction_date AS DATE) AS contact_day, agent_name AS agent_code
    FROM ticket_latest
    UNION ALL
    SELECT 1, CAST(CASE WHEN regexp_full_match(contact_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        THEN try_strptime(contact_date, '%d/%m/%Y %H:%M:%S') END AS DATE), agent_pseudo_name
    FROM document_latest
    UNION ALL
    SELECT 2, CAST(CASE WHEN regexp_full_match(date_of_interaction_text, '[0-9]{14}')
                        THEN try_strptime(date_of_interaction_text, '%Y%m%d%H%M%S') END AS DATE),
           nullif(agent_code_text, '')
    FROM message_latest
)
