-- uses: _messages
SELECT source_id, number + 1 AS first_missing, following - 1 AS last_missing, following - number - 1 AS missing
FROM (SELECT source_id, number, lead(number) OVER (PARTITION BY source_id ORDER BY number) AS following
      FROM (SELECT CAST(3 AS BIGINT) AS source_id, CAST(regexp_extract(file_name, '^([0-9]+)_', 1) AS BIGINT) AS number FROM ticket_lines
            WHERE regexp_full_match(file_name, '[0-9]+_TELVANA_Data_.*\.csv')
            UNION SELECT 1, serial_number FROM contact_documents
            UNION SELECT 2, archive_id FROM archive WHERE archive_id <> 0))
WHERE following > number + 1
