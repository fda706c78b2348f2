-- open: approx_customers, approx_orders
SELECT region_id, year, month, total(net_revenue) AS net_revenue
FROM sales
GROUP BY ROLLUP (region_id), ROLLUP (year, month)
HAVING count(*) > 0
