-- uses: _current_versions
WITH kpis AS (
    SELECT support_area_id, count(*) AS contacts, avg(handle_time) AS avg_handle_time, avg(work_time) AS avg_work_time,
           avg(first_contact_resolution) AS fcr_rate, avg(customer_rating) AS avg_rating
    FROM current_versions WHERE is_valid_data = 1 GROUP BY support_area_id
),
names AS (SELECT support_area_id, max(support_area_name) AS support_area_name FROM support_areas GROUP BY support_area_id)
SELECT k.support_area_id, n.support_area_name, k.contacts, k.avg_handle_time, k.avg_work_time, k.fcr_rate, k.avg_rating
FROM kpis k LEFT JOIN names n ON k.support_area_id IS NOT DISTINCT FROM n.support_area_id
