SELECT order_line_id, order_id, product_id, product_name, category, customer_id, segment, order_date,
    strftime(order_date, '%Y-%m') AS sales_month, region_id, region_name, country, quantity,
    discount_percent, gross::DECIMAL(28,6) AS gross_revenue, discount::DECIMAL(28,6) AS discount_amount,
    net::DECIMAL(28,6) AS net_revenue, cost::DECIMAL(28,6) AS cogs, profit::DECIMAL(28,6) AS gross_profit
FROM wide
