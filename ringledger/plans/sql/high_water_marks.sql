-- uses: _ticket_batch, _messages
SELECT coalesce((SELECT max(file_number) FROM scan), 0) AS max_file_number,
       coalesce((SELECT max(ticket_identifier) FROM scan), 0) AS max_ticket_id,
       coalesce((SELECT max(archive_id) FROM messages), 0) AS max_archive_id
