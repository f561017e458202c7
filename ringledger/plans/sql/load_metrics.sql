-- uses: _ticket_batch
SELECT count(*) AS batch_count,
       count(*) FILTER (WHERE router_group = 'INSERT') AS insert_count,
       count(*) FILTER (WHERE router_group = 'UPDATE') AS update_count,
       count(*) FILTER (WHERE router_group = 'DUPLICATE') AS duplicate_count,
       count(*) FILTER (WHERE router_group <> 'DUPLICATE') AS upsert_count,
       count(*) FILTER (WHERE router_group <> 'DUPLICATE' AND is_valid_data = 1) AS valid_count,
       count(*) FILTER (WHERE router_group <> 'DUPLICATE' AND is_valid_data = 0) AS invalid_count,
       CAST(CASE WHEN count(*) FILTER (WHERE router_group <> 'DUPLICATE') = 0 THEN 0
            ELSE round(100.0 * count(*) FILTER (WHERE router_group <> 'DUPLICATE' AND is_valid_data = 1)
                       / count(*) FILTER (WHERE router_group <> 'DUPLICATE'), 0) END AS INTEGER)
           AS data_valid_percentage
FROM conformed_all
