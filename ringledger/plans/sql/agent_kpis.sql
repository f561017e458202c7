-- uses: _current_versions
WITH kpis AS (
    SELECT agent_id, count(*) AS contacts, avg(handle_time) AS avg_handle_time, avg(work_time) AS avg_work_time,
           avg(first_contact_resolution) AS fcr_rate, avg(customer_rating) AS avg_rating
    FROM current_versions WHERE is_valid_data = 1 GROUP BY agent_id
),
names AS (SELECT agent_id, max(pseudo_code) AS pseudo_code FROM agents GROUP BY agent_id)
SELECT k.agent_id, n.pseudo_code, k.contacts, k.avg_handle_time, k.avg_work_time, k.fcr_rate, k.avg_rating
FROM kpis k LEFT JOIN names n ON k.agent_id IS NOT DISTINCT FROM n.agent_id
