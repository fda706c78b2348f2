SELECT source_name, strftime(received_at, '%Y-%m') AS batch_id, count(*) AS row_count,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT source_name, received_at FROM clean_rows UNION ALL SELECT 'discounts', received_at FROM raw_discounts)
GROUP BY ALL
