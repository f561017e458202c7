-- uses: _messages
WITH seen AS (
    SELECT *, max(archive_id) OVER (PARTITION BY "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
    FROM messages WHERE archive_id IS NOT NULL
),
accepted AS (SELECT * FROM seen WHERE archive_id > greatest(0, coalesce(max_seen, 0)))
SELECT archive_id, stream_record_id, payload AS streaming_data FROM accepted
QUALIFY row_number() OVER (PARTITION BY archive_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
