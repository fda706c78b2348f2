SELECT source_name, record_id, fault[1] AS reason, fault[2] AS column_name, received_at
FROM clean_rows
WHERE fault IS NOT NULL
