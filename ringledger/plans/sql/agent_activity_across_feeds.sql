-- uses: _ticket_batch, _messages, _collection, _feed_records
SELECT r.source_id, r.agent_code, count(*) AS contacts,
       coalesce(bool_or(a.pseudo_code IS NOT NULL), false) AS known
FROM feed_records r
LEFT JOIN (SELECT DISTINCT source_id, pseudo_code FROM agents WHERE active_flag = 1) a
       ON a.source_id = r.source_id AND a.pseudo_code = r.agent_code
GROUP BY 1, 2
