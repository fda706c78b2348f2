-- open: cluster_id
SELECT customer_id, ((SELECT max(order_date) FROM sales) - max(order_date))::INT AS recency_days,
    count(DISTINCT order_id) AS total_orders, total(net_revenue) AS total_spend,
    ratio(sum(discount_percent), count(*)) AS avg_discount_pct
FROM sales
GROUP BY customer_id
HAVING total_spend > 0
