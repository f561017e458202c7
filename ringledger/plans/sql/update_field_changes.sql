-- uses: _ticket_batch
WITH pairs AS (
    SELECT c.source_system_identifier, u.attribute, u.old_value, u.new_value
    FROM conformed c JOIN interaction_versions o ON o.csd_id = c.historic_csd_id,
    LATERAL (VALUES
        ('agent_id', CAST(o.agent_id AS VARCHAR), CAST(c.agent_id AS VARCHAR)),
        ('interaction_date', strftime(o.interaction_date, '%Y-%m-%d %H:%M:%S'), strftime(c.interaction_date, '%Y-%m-%d %H:%M:%S')),
        ('support_area_id', CAST(o.support_area_id AS VARCHAR), CAST(c.support_area_id AS VARCHAR)),
        ('interaction_status', o.interaction_status, c.interaction_status),
        ('interaction_type', o.interaction_type, c.interaction_type),
        ('customer_type_id', CAST(o.customer_type_id AS VARCHAR), CAST(c.customer_type_id AS VARCHAR)),
        ('handle_time', CAST(o.handle_time AS VARCHAR), CAST(c.handle_time AS VARCHAR)),
        ('work_time', CAST(o.work_time AS VARCHAR), CAST(c.work_time AS VARCHAR)),
        ('first_contact_resolution', CAST(o.first_contact_resolution AS VARCHAR), CAST(c.first_contact_resolution AS VARCHAR)),
        ('query_status', o.query_status, c.query_status),
        ('solution_type', o.solution_type, c.solution_type),
        ('customer_rating', CAST(o.customer_rating AS VARCHAR), CAST(c.customer_rating AS VARCHAR))
    ) AS u(attribute, old_value, new_value)
    WHERE c.router_group = 'UPDATE'
)
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
