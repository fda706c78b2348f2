WITH failed_checks AS (
    SELECT source_name FROM source_names ANTI JOIN clean_rows USING (source_name)
    UNION ALL SELECT table_name FROM table_sizes WHERE row_count = 0
    UNION ALL SELECT DISTINCT column_name FROM orphans
    UNION ALL SELECT DISTINCT 'line_count' FROM staged_lines ANTI JOIN sales USING (order_line_id)
)
SELECT unnest([1, 2, 3, 4, 5]) AS stage_no,
    unnest(['land', 'load', 'validate', 'publish', 'export']) AS stage_name,
    'done' AS status, 1 AS times_completed,
    unnest([
        (SELECT count(*) FROM clean_rows), (SELECT count(*) FROM sales), (SELECT count(*) FROM failed_checks),
        13, (SELECT count(*) FROM mart_rows)
    ]) AS item_count
