SELECT source_name, record_id, count(*) AS copies, count(DISTINCT content) AS versions,
    min(received_at) AS first_received, max(received_at) AS last_received,
    count(DISTINCT content) FILTER (is_last) > 1 AS is_ambiguous
FROM (
    SELECT *, received_at = max(received_at) OVER (PARTITION BY source_name, record_id) AS is_last
    FROM clean_rows
    WHERE fault IS NULL
)
GROUP BY source_name, record_id
HAVING count(*) > 1
