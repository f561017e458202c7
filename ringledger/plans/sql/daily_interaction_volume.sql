-- uses: _current_versions
SELECT CAST(interaction_date AS DATE) AS interaction_day, interaction_type, count(*) AS contacts,
       count(*) FILTER (WHERE interaction_status = 'DROPPED') AS dropped,
       count(*) FILTER (WHERE interaction_status = 'TRANSFERRED') AS transferred,
       count(*) FILTER (WHERE is_valid_data = 0) AS invalid
FROM current_versions GROUP BY 1, 2
