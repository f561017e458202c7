-- uses: _messages
SELECT stream_record_id, archive_id, count(*) OVER (PARTITION BY stream_record_id) AS revisions, streaming_data
FROM archive WHERE stream_record_id <> 0
QUALIFY row_number() OVER (PARTITION BY stream_record_id ORDER BY archive_id DESC) = 1
