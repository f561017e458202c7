-- uses: _ticket_batch, _messages, _collection, _feed_records
SELECT source_id, contact_day, count(*) AS contacts FROM feed_records GROUP BY 1, 2
