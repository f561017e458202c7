-- uses: _messages
SELECT archive_id, count(*) AS copies, count(DISTINCT payload) AS distinct_payloads,
       count(DISTINCT "partition") AS partitions, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM messages WHERE archive_id IS NOT NULL
GROUP BY archive_id HAVING count(*) >= 2
