SELECT coalesce(max(serial_number), 0) AS max_serial_number, coalesce(max(record_id), 0) AS max_record_id
FROM contact_documents
