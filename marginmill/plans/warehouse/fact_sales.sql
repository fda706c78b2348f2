-- open: customer_key, product_key, region_key
SELECT order_line_id, order_id, strftime(order_date, '%Y%m%d')::INT AS date_key, quantity, unit_price,
    unit_cost, discount_percent, gross_revenue, discount_amount, net_revenue, cogs, gross_profit,
    order_date, customer_id, product_id, region_id
FROM sales
