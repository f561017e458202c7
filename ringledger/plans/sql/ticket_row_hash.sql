-- uses: _ticket_batch
SELECT ticket_identifier, source_system_identifier, source_hash_key FROM hashed
