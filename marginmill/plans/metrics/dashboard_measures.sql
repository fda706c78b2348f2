SELECT year, category, region_id, segment, total(net_revenue) AS total_revenue,
    total(gross_profit) AS total_profit,
    CASE WHEN total_revenue = 0 THEN 0 ELSE total_profit::DOUBLE / total_revenue::DOUBLE END AS profit_margin,
    count(*) AS total_orders, total_revenue::DOUBLE / total_orders AS average_order_value,
    count(DISTINCT order_id) AS distinct_orders
FROM sales
GROUP BY CUBE (year, category, region_id, segment)
HAVING count(*) > 0
