-- open: drawn_customer_id, drawn_join_date
SELECT order_id, order_date
FROM staged_orders
WHERE order_date >= (SELECT min(join_date) FROM staged_customers SEMI JOIN staged_orders USING (customer_id))
