-- open: predicted_revenue
SELECT customer_id, total(if(age >= 0, net_revenue, 0)) AS past_revenue,
    total(if(age < 0, net_revenue, 0)) AS actual_revenue
FROM (SELECT *, max(order_date) OVER () - order_date - 180 AS age FROM sales)
GROUP BY customer_id
HAVING max(age) >= 0
