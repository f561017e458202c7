-- uses: _ticket_batch
WITH per_file AS (
    SELECT file_name, file_number, max(file_modified) AS modified FROM feed_lines GROUP BY 1, 2
)
SELECT count(*) AS file_count,
       arg_max(file_name, (modified, file_number)) AS latest_file,
       max(modified) AS latest_modified,
       coalesce(max(file_number), 0) AS max_file_number,
       coalesce(max(file_number), 0) + 1 AS next_file_number
FROM per_file
