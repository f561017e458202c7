-- The document collection after applying every recorded write: the latest write per _id.
collection AS (
    SELECT * EXCLUDE (written_at), written_at FROM contact_documents
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY written_at DESC) = 1
)
