-- The current version of each key: its active version with the highest csd_id.
current_versions AS (
    SELECT * FROM interaction_versions WHERE active_flag = 1
    QUALIFY row_number() OVER (PARTITION BY source_id, source_system_identifier ORDER BY csd_id DESC) = 1
)
