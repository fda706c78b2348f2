SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS order_count, count(DISTINCT month_start_date) AS active_months,
    sum(quantity)::BIGINT AS units, total(net_revenue) AS net_revenue, total(gross_profit) AS gross_profit,
    total(discount_amount) AS discount_amount, ratio(sum(discount_percent), count(*)) AS avg_discount_pct,
    pct(sum(gross_profit), sum(net_revenue)) AS profit_margin_pct
FROM sales
GROUP BY ALL
