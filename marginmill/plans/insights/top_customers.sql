WITH bought AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, total(net_revenue) AS net_revenue,
        total(gross_profit) AS gross_profit, sum(sum(gross_profit)) OVER () AS all_profit
    FROM sales
    GROUP BY customer_id
)
SELECT customer_id, row_number() OVER (ORDER BY gross_profit DESC, customer_id)::INT AS place, customer_name,
    segment, order_count, net_revenue, gross_profit, pct(gross_profit, all_profit) AS profit_share_pct
FROM bought JOIN staged_customers USING (customer_id)
QUALIFY place <= 100
