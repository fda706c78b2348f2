WITH list_prices AS (
    SELECT product_id, received_at, max(unit_price) AS list_price FROM clean_products WHERE fault IS NULL GROUP BY ALL
)
SELECT category, month_start_date, count(*) AS order_line_count, count(*) - count(list_price) AS unlisted_lines,
    count(*) FILTER (unit_price < list_price) AS below_list_lines,
    coalesce(total(quantity * list_price::DECIMAL(24,2)), 0) AS list_revenue,
    total(if(list_price IS NULL, 0, gross_revenue)) AS charged_revenue,
    pct(charged_revenue, list_revenue) AS realization_pct
FROM sales s
ASOF LEFT JOIN list_prices p ON s.product_id = p.product_id AND s.order_date::TIMESTAMP >= p.received_at
GROUP BY category, month_start_date
