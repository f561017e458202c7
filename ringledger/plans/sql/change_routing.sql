-- uses: _ticket_batch
SELECT source_system_identifier, source_hash_key, historic_csd_id, historic_hash, router_group FROM routed
