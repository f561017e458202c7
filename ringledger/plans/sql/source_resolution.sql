SELECT source_id, source_name FROM feed_sources
WHERE active_flag = 1 AND upper(source_name) = 'TELVANA'
ORDER BY source_id LIMIT 1
