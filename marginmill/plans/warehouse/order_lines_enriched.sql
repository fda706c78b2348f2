WITH granted AS (
    SELECT order_line_id, count(*) AS grants, total(discount_amount) AS amount FROM staged_discounts GROUP BY ALL
)
SELECT order_line_id, order_id, order_date, customer_id, product_id, category,
    round(gross, 2)::DECIMAL(24,2) AS gross_revenue, round(discount, 2)::DECIMAL(24,2) AS discount_amount,
    round(net, 2)::DECIMAL(24,2) AS net_revenue, round(cost, 2)::DECIMAL(24,2) AS cogs,
    round(profit, 2)::DECIMAL(24,2) AS gross_profit,
    coalesce(grants, 0) AS extra_discount_count, coalesce(amount, 0) AS extra_discount_amount
FROM priced_lines
JOIN staged_orders USING (order_id)
JOIN staged_products USING (product_id)
LEFT JOIN granted USING (order_line_id)
