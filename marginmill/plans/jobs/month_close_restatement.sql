WITH closes AS (
    SELECT DISTINCT date_trunc('month', order_date)::DATE AS month_start_date,
        month_start_date + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closed_at
    FROM clean_orders WHERE fault IS NULL
),
orders_then AS (
    SELECT DISTINCT ON (closed_at, order_id) * FROM closes JOIN clean_orders ON received_at < closed_at
    WHERE fault IS NULL
    ORDER BY received_at DESC, customer_id DESC, order_date DESC, region_id DESC, channel DESC
),
lines_then AS (
    SELECT DISTINCT ON (closed_at, order_line_id) *,
        quantity * unit_price::DECIMAL(24,2) AS gross, gross * discount_percent * 0.01 AS discount,
        gross - discount AS net, quantity * unit_cost::DECIMAL(24,2) AS cost, net - cost AS profit
    FROM closes JOIN clean_lines ON received_at < closed_at
    WHERE fault IS NULL
    ORDER BY received_at DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC,
        discount_percent DESC, unit_cost DESC
),
arrivals AS (SELECT source_name, record_id, min(received_at) AS since FROM clean_rows WHERE fault IS NULL GROUP BY ALL),
closed AS (
    SELECT o.month_start_date, order_line_id, round(net, 2) AS old_net, round(profit, 2) AS old_profit
    FROM orders_then o JOIN lines_then USING (closed_at, order_id)
    JOIN arrivals c ON c.source_name = 'customers' AND c.record_id = customer_id
    JOIN arrivals r ON r.source_name = 'regions' AND r.record_id = region_id
    JOIN arrivals p ON p.source_name = 'products' AND p.record_id = product_id
    WHERE date_trunc('month', order_date) = o.month_start_date AND greatest(c.since, r.since, p.since) < closed_at
        AND greatest(abs(gross), abs(discount), abs(net), abs(cost), abs(profit)) < 999999999999.995
)
SELECT month_start_date,
    coalesce(total(old_net), 0) AS closed_revenue, coalesce(total(old_profit), 0) AS closed_profit,
    coalesce(total(net_revenue), 0) AS current_revenue, coalesce(total(gross_profit), 0) AS current_profit,
    count(*) FILTER (old_net IS NULL) AS added_lines, count(*) FILTER (net_revenue IS NULL) AS removed_lines,
    count(*) FILTER (old_net <> net_revenue OR old_profit <> gross_profit) AS changed_lines,
    coalesce(total(if(old_net IS NULL, net_revenue, 0)), 0) AS added_revenue,
    coalesce(total(if(net_revenue IS NULL, old_net, 0)), 0) AS removed_revenue,
    coalesce(total(net_revenue - old_net), 0) AS changed_revenue
FROM closed FULL JOIN sales USING (month_start_date, order_line_id)
GROUP BY ALL
