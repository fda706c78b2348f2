WITH calendar AS (
    SELECT region_id, category,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM sales
    GROUP BY region_id, category
),
days AS (
    SELECT region_id, category, order_date AS sales_date, coalesce(total(net_revenue), 0) AS net_revenue,
        coalesce(total(gross_profit), 0) AS gross_profit, count(order_line_id) AS order_line_count
    FROM calendar LEFT JOIN sales USING (region_id, category, order_date)
    GROUP BY ALL
)
SELECT *, order_line_count = 0 AS is_filled,
    (sum(net_revenue) OVER (PARTITION BY region_id, category ORDER BY sales_date RANGE INTERVAL 27 DAYS PRECEDING))
        ::DECIMAL(24,2) AS trailing_28d_revenue
FROM days
