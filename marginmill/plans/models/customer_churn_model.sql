-- open: churn_probability
SELECT customer_id, (min(age) FILTER (age >= 0))::INT AS recency_days,
    count(DISTINCT order_id) FILTER (age >= 0) AS past_orders, min(age) >= 0 AS churned
FROM (SELECT *, max(order_date) OVER () - order_date - 180 AS age FROM sales)
GROUP BY customer_id
HAVING max(age) >= 0
