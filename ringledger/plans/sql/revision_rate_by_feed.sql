-- uses: _ticket_batch, _messages, _collection
WITH per_id AS (
    SELECT 'CSV' AS feed, ticket_identifier IS NOT NULL AS known, count(*) AS n FROM scan GROUP BY ticket_identifier
    UNION ALL SELECT 'JSON', record_id IS NOT NULL, count(*) FROM collection GROUP BY record_id
    UNION ALL SELECT 'XML', stream_record_id <> 0, count(*) FROM archive GROUP BY stream_record_id
)
SELECT feed, count(*) FILTER (WHERE known) AS business_ids, count(*) FILTER (WHERE known AND n >= 2) AS revised_ids,
       CASE WHEN count(*) FILTER (WHERE known) > 0
            THEN (count(*) FILTER (WHERE known AND n >= 2)) / (count(*) FILTER (WHERE known)) ELSE 0.0 END AS revised_share,
       sum(n) AS records
FROM per_id GROUP BY feed
