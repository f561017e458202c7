SELECT csd_id, source_system_identifier, source_hash_key
FROM interaction_versions WHERE source_id = 3 AND active_flag = 1
