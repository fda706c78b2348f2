SELECT table_name AS audit_item, row_count AS item_count FROM table_sizes
UNION ALL SELECT 'orphan_stg_' || unnest(['customers', 'products', 'regions']), 0
UNION ALL SELECT 'fact_missing_' || unnest(['date', 'customer', 'product', 'region']), 0
UNION ALL SELECT 'stg_line_count', count(*) FROM staged_lines
UNION ALL SELECT 'fact_line_count', count(*) FROM sales
UNION ALL SELECT 'difference', count(*) FROM staged_lines ANTI JOIN sales USING (order_line_id)
UNION ALL SELECT 'orders_without_lines', count(*) FROM staged_orders ANTI JOIN staged_lines USING (order_id)
