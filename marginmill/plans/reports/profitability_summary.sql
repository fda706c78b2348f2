WITH month_totals AS (
    SELECT strftime(order_date, '%Y-%m') AS label, sum(net) AS net FROM wide GROUP BY ALL
),
ordering_customers AS (
    SELECT count(*) > 1 AS is_repeat FROM staged_orders GROUP BY customer_id
),
sizes AS (
    SELECT (SELECT count(*) FROM staged_customers) AS customer_rows,
        (SELECT count(*) FROM staged_products) AS product_rows,
        (SELECT count(*) FROM staged_regions) AS region_rows,
        (SELECT count(*) FROM staged_orders) AS order_rows,
        (SELECT count(*) FROM staged_lines) AS line_rows
),
span AS (
    SELECT min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
        (last_sale_date - first_sale_date + 1)::INT AS span_days
    FROM wide
),
amounts AS (
    SELECT total(gross) AS gross_revenue, total(net) AS net_revenue, total(cost) AS cogs,
        total(profit) AS gross_profit, pct(sum(profit), sum(net)) AS margin_pct,
        ratio(sum(discount_percent), count(*)) AS avg_discount_pct
    FROM priced_lines
)
SELECT *, ratio(line_rows, order_rows) AS lines_per_order,
    (SELECT pct(count(*) FILTER (is_repeat), count(*)) FROM ordering_customers) AS repeat_customer_pct,
    (SELECT label FROM month_totals ORDER BY net DESC, label LIMIT 1) AS peak_month,
    (SELECT round(max(net), 2)::DECIMAL(24,2) FROM month_totals) AS peak_revenue,
    (SELECT label FROM month_totals ORDER BY net, label LIMIT 1) AS lowest_month,
    (SELECT round(min(net), 2)::DECIMAL(24,2) FROM month_totals) AS lowest_revenue,
    (SELECT count(*) FROM (SELECT 1 FROM wide GROUP BY product_id HAVING sum(profit) < 0)) AS loss_making_products
FROM sizes POSITIONAL JOIN span POSITIONAL JOIN amounts
