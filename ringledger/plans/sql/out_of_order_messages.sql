-- uses: _messages
WITH seen AS (
    SELECT "partition", "offset", archive_id, "timestamp",
           max(archive_id) OVER (PARTITION BY "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
    FROM messages WHERE archive_id IS NOT NULL
)
SELECT "partition", "offset", archive_id, max_seen, "timestamp" FROM seen WHERE archive_id <= max_seen
