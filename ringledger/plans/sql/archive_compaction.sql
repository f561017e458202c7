-- uses: _messages
SELECT archive_id, stream_record_id, streaming_data FROM archive
