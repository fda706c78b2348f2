-- open: effect
WITH margins AS (
    SELECT *, greatest(-100, least(100, 100 * gross_profit::DOUBLE / net_revenue)) AS margin
    FROM sales
    WHERE net_revenue > 0
)
SELECT if(customer_id IS NULL, 'product', 'customer') AS member_type,
    coalesce(customer_id, product_id) AS member_id, count(*) AS order_line_count,
    (SELECT avg(margin) FROM margins) AS base_margin
FROM margins
GROUP BY GROUPING SETS ((customer_id), (product_id))
