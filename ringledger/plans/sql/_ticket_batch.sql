-- The next ticket load stated in SQL: delivery lines above the source's mark, typed, cleaned,
-- deduplicated (last arrival wins), hashed, routed against the active history, and conformed.
feed_lines AS (
    SELECT DISTINCT ON (file_name, row_pos)
        CAST(regexp_extract(file_name, '^([0-9]+)_', 1) AS BIGINT) AS file_number, *
    FROM ticket_lines
    WHERE regexp_full_match(file_name, '[0-9]+_TELVANA_Data_.*\.csv')
),
mark AS (
    SELECT coalesce(max(coalesce(last_loaded_record_id, 0)), 0) AS m
    FROM feed_sources WHERE upper(source_name) = 'TELVANA'
),
scan AS (
    SELECT file_number, file_name, row_pos,
        CASE WHEN regexp_full_match(ticket_identifier, '-?[0-9]+')
             THEN TRY_CAST(ticket_identifier AS INTEGER) END AS ticket_identifier,
        ticket_identifier AS raw_identifier,
        support_category, agent_name, date_of_call, call_status, call_type, type_of_customer,
        duration AS raw_duration, work_time AS raw_work_time, ticket_status,
        resolved_in_first_contact AS raw_resolved, resolution_category, rating AS raw_rating
    FROM feed_lines
),
cleaned AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_duration, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(raw_duration AS DECIMAL(38,6))) AS INTEGER) END AS duration,
        CASE WHEN regexp_full_match(raw_work_time, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(raw_work_time AS DECIMAL(38,6))) AS INTEGER) END AS work_time,
        CASE WHEN regexp_full_match(raw_resolved, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(raw_resolved AS DECIMAL(38,6))) AS INTEGER) END AS resolved_in_first_contact,
        CASE WHEN raw_rating IN ('WORST', 'BAD', 'NEUTRAL', 'GOOD', 'BEST') THEN raw_rating END AS rating,
        CASE WHEN regexp_full_match(date_of_call, '[0-9]{14}')
             THEN try_strptime(date_of_call, '%m%d%Y%H%M%S') END AS interaction_date,
        CASE raw_rating WHEN 'WORST' THEN 1 WHEN 'BAD' THEN 2 WHEN 'NEUTRAL' THEN 3
                        WHEN 'GOOD' THEN 4 WHEN 'BEST' THEN 5 END AS customer_rating
    FROM scan
),
new_lines AS (
    SELECT * FROM cleaned WHERE file_number > (SELECT m FROM mark)
),
deduped AS (
    SELECT * FROM new_lines WHERE ticket_identifier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_identifier
                               ORDER BY file_number DESC, row_pos DESC, file_name DESC) = 1
),
hashed AS (
    SELECT *, 'TELVANA - ' || CAST(ticket_identifier AS VARCHAR) AS source_system_identifier,
        md5(concat_ws('||',
            coalesce(CAST(ticket_identifier AS VARCHAR), 'NULL'), coalesce(support_category, 'NULL'),
            coalesce(agent_name, 'NULL'), coalesce(date_of_call, 'NULL'), coalesce(call_status, 'NULL'),
            coalesce(call_type, 'NULL'), coalesce(type_of_customer, 'NULL'),
            coalesce(CAST(duration AS VARCHAR), 'NULL'), coalesce(CAST(work_time AS VARCHAR), 'NULL'),
            coalesce(ticket_status, 'NULL'), coalesce(CAST(resolved_in_first_contact AS VARCHAR), 'NULL'),
            coalesce(resolution_category, 'NULL'), coalesce(rating, 'NULL'))) AS source_hash_key
    FROM deduped
),
history AS (
    SELECT source_system_identifier, csd_id AS historic_csd_id, source_hash_key AS historic_hash
    FROM interaction_versions
    WHERE source_id = 3 AND active_flag = 1
    QUALIFY row_number() OVER (PARTITION BY source_system_identifier ORDER BY csd_id DESC) = 1
),
routed AS (
    SELECT h.*, hist.historic_csd_id, hist.historic_hash,
        CASE WHEN hist.historic_csd_id IS NULL THEN 'INSERT'
             WHEN h.source_hash_key = hist.historic_hash THEN 'DUPLICATE'
             ELSE 'UPDATE' END AS router_group
    FROM hashed h LEFT JOIN history hist USING (source_system_identifier)
),
agent_ids AS (
    SELECT pseudo_code AS name, max(agent_id) AS id FROM agents
    WHERE source_id = 3 AND active_flag = 1 GROUP BY 1
),
area_ids AS (
    SELECT support_area_name AS name, max(support_area_id) AS id FROM support_areas
    WHERE source_id = 3 AND active_flag = 1 GROUP BY 1
),
customer_ids AS (
    SELECT customer_type_name AS name, max(customer_type_id) AS id FROM customer_types
    WHERE source_id = 3 AND active_flag = 1 GROUP BY 1
),
conformed_all AS (
    SELECT CAST(3 AS BIGINT) AS source_id, r.source_system_identifier,
        a.id AS agent_id, r.interaction_date, s.id AS support_area_id,
        r.call_status AS interaction_status, r.call_type AS interaction_type, c.id AS customer_type_id,
        r.duration AS handle_time, r.work_time, r.resolved_in_first_contact AS first_contact_resolution,
        r.ticket_status AS query_status, r.resolution_category AS solution_type, r.customer_rating,
        r.source_hash_key,
        CASE WHEN a.id IS NULL OR r.interaction_date IS NULL OR s.id IS NULL OR r.call_status IS NULL
                  OR r.call_type IS NULL OR c.id IS NULL OR r.duration IS NULL OR r.work_time IS NULL
                  OR r.resolved_in_first_contact IS NULL OR r.ticket_status IS NULL
                  OR r.resolution_category IS NULL OR r.customer_rating IS NULL
             THEN 0 ELSE 1 END AS is_valid_data,
        r.router_group, r.historic_csd_id
    FROM routed r
    LEFT JOIN agent_ids a ON r.agent_name = a.name
    LEFT JOIN area_ids s ON r.support_category = s.name
    LEFT JOIN customer_ids c ON r.type_of_customer = c.name
),
conformed AS (
    SELECT * FROM conformed_all WHERE router_group <> 'DUPLICATE'
)
