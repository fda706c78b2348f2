WITH early AS (
    SELECT * FROM clean_rows WHERE fault IS NULL AND received_at < '2025-07-01'
),
early_orders AS (
    SELECT DISTINCT ON (order_id) * FROM clean_orders WHERE fault IS NULL AND received_at < '2025-07-01'
    ORDER BY received_at DESC, customer_id DESC, order_date DESC, region_id DESC
),
early_lines AS (
    SELECT DISTINCT ON (order_line_id) *, quantity * unit_price::DECIMAL(24,2) AS gross,
        gross * (100 - discount_percent) * 0.01 AS net, quantity * unit_cost::DECIMAL(24,2) AS cost
    FROM clean_lines WHERE fault IS NULL AND received_at < '2025-07-01'
    ORDER BY received_at DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC,
        discount_percent DESC, unit_cost DESC
),
early_sales AS (
    SELECT early_lines.*, order_date, customer_id, region_id
    FROM early_lines JOIN early_orders USING (order_id)
    WHERE product_id IN (SELECT record_id FROM early WHERE source_name = 'products')
        AND customer_id IN (SELECT record_id FROM early WHERE source_name = 'customers')
        AND region_id IN (SELECT record_id FROM early WHERE source_name = 'regions')
        AND greatest(abs(gross), abs(gross - net), abs(net), abs(cost), abs(net - cost)) < 999999999999.995
)
SELECT order_line_id,
    CASE
        WHEN b.order_id IS NULL THEN 'insert'
        WHEN a.order_id IS NULL THEN 'delete'
        WHEN a.order_id = b.order_id AND a.order_date = b.order_date AND a.customer_id = b.customer_id
            AND a.product_id = b.product_id AND a.region_id = b.region_id AND a.quantity = b.quantity
            AND a.unit_price = b.unit_price AND a.unit_cost = b.unit_cost
            AND a.discount_percent = b.discount_percent THEN 'unchanged'
        ELSE 'update'
    END AS merge_action,
    a.order_date, a.customer_id, a.region_id, a.net_revenue, a.gross_profit,
    round(b.net, 2)::DECIMAL(14,2) AS previous_net_revenue
FROM early_sales b FULL JOIN sales a USING (order_line_id)
