SELECT 'regions' AS source_name, region_id AS record_id,
    concat_ws('|', region_id, region_name, country) AS record_text
FROM staged_regions
UNION ALL
SELECT 'products', product_id, concat_ws('|', product_id, product_name, category, unit_cost, unit_price)
FROM staged_products
UNION ALL
SELECT 'customers', customer_id, concat_ws('|', customer_id, customer_name, segment, join_date)
FROM staged_customers
UNION ALL
SELECT 'orders', order_id, concat_ws('|', order_id, customer_id, order_date, region_id)
FROM staged_orders
UNION ALL
SELECT 'order_lines', order_line_id,
    concat_ws('|', order_line_id, order_id, product_id, quantity, unit_price, discount_percent, unit_cost)
FROM staged_lines
