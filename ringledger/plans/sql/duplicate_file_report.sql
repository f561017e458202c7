-- uses: _ticket_batch
WITH sizes AS (SELECT file_name, file_number, count(*) AS line_count FROM feed_lines GROUP BY 1, 2),
pairs AS (
    SELECT a.file_name, a.file_number, b.file_name AS other, b.file_number AS other_number, a.line_count
    FROM sizes a JOIN sizes b ON a.line_count = b.line_count AND b.file_number < a.file_number
),
same AS (
    SELECT p.* FROM pairs p
    WHERE NOT EXISTS (
        SELECT 1 FROM feed_lines x JOIN feed_lines y ON y.file_name = p.other AND y.row_pos = x.row_pos
        WHERE x.file_name = p.file_name
          AND (x.ticket_identifier IS DISTINCT FROM y.ticket_identifier OR x.support_category IS DISTINCT FROM y.support_category
            OR x.agent_name IS DISTINCT FROM y.agent_name OR x.date_of_call IS DISTINCT FROM y.date_of_call
            OR x.call_status IS DISTINCT FROM y.call_status OR x.call_type IS DISTINCT FROM y.call_type
            OR x.type_of_customer IS DISTINCT FROM y.type_of_customer OR x.duration IS DISTINCT FROM y.duration
            OR x.work_time IS DISTINCT FROM y.work_time OR x.ticket_status IS DISTINCT FROM y.ticket_status
            OR x.resolved_in_first_contact IS DISTINCT FROM y.resolved_in_first_contact
            OR x.resolution_category IS DISTINCT FROM y.resolution_category OR x.rating IS DISTINCT FROM y.rating))
      AND (SELECT count(*) FROM feed_lines x JOIN feed_lines y ON y.file_name = p.other AND y.row_pos = x.row_pos
           WHERE x.file_name = p.file_name) = p.line_count
)
SELECT file_name, file_number, arg_min(other, other_number) AS duplicate_of, any_value(line_count) AS line_count
FROM same GROUP BY file_name, file_number
