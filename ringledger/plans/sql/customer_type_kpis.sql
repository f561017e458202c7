-- uses: _current_versions
WITH kpis AS (
    SELECT customer_type_id, count(*) AS contacts, avg(handle_time) AS avg_handle_time, avg(work_time) AS avg_work_time,
           avg(first_contact_resolution) AS fcr_rate, avg(customer_rating) AS avg_rating
    FROM current_versions WHERE is_valid_data = 1 GROUP BY customer_type_id
),
names AS (SELECT customer_type_id, max(customer_type_name) AS customer_type_name FROM customer_types GROUP BY customer_type_id)
SELECT k.customer_type_id, n.customer_type_name, k.contacts, k.avg_handle_time, k.avg_work_time, k.fcr_rate, k.avg_rating
FROM kpis k LEFT JOIN names n ON k.customer_type_id IS NOT DISTINCT FROM n.customer_type_id
