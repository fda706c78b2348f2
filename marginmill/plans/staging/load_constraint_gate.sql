WITH repeats AS (
    SELECT source_name FROM clean_rows WHERE fault IS NULL GROUP BY source_name, record_id HAVING count(*) > 1
),
counts AS (
    SELECT s.source_name, count(received_at) AS raw_rows,
        count(*) FILTER (fault[1] = 'bad_date') AS bad_dates,
        (SELECT count(*) FROM raw_order_lines WHERE quantity IS NULL AND s.source_name = 'order_lines')
            AS blank_quantities,
        count(*) FILTER (fault[1] = 'missing_value') AS incomplete_rows,
        count(*) FILTER (fault[1] = 'oversize') AS oversize_rows,
        (SELECT count(*) FROM repeats WHERE repeats.source_name = s.source_name) AS repeated_keys
    FROM source_names s LEFT JOIN clean_rows USING (source_name)
    GROUP BY s.source_name
)
SELECT *, bad_dates + blank_quantities + oversize_rows + repeated_keys = 0 AS may_load FROM counts
