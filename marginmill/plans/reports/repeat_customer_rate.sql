SELECT count(*) AS order_rows,
    pct(count(DISTINCT customer_id) FILTER (placed > 1), count(DISTINCT customer_id)) AS repeat_customer_pct
FROM (SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS placed FROM staged_orders)
