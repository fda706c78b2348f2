WITH losses AS (
    SELECT product_id, month_start_date AS lost_in, sum(net_revenue) AS net, sum(gross_profit) AS profit,
        lag(lost_in) OVER (PARTITION BY product_id ORDER BY lost_in) + INTERVAL 1 MONTH
            IS DISTINCT FROM lost_in AS starts_streak
    FROM sales
    GROUP BY product_id, month_start_date
    HAVING profit < 0
)
SELECT product_id, min(lost_in) AS first_month, max(lost_in) AS last_month, count(*)::INT AS month_count,
    total(net) AS net_revenue, total(profit) AS gross_profit,
    max(lost_in) = (SELECT max(month_start_date) FROM sales) AS is_ongoing
FROM (SELECT *, sum(starts_streak::INT) OVER (PARTITION BY product_id ORDER BY lost_in) AS streak FROM losses)
GROUP BY product_id, streak
HAVING count(*) >= 3
