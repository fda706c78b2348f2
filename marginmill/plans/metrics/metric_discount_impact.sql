SELECT year, quarter, segment, channel, count(*) AS order_line_count,
    count(*) FILTER (discount_percent > 0) AS discounted_line_count,
    total(gross_revenue) AS gross_revenue, total(discount_amount) AS total_discount_amount,
    total(gross_revenue - net_revenue) AS revenue_forgone,
    pct(sum(discount_amount), sum(gross_revenue)) AS discount_rate_pct,
    ratio(sum(discount_percent), count(*)) AS avg_discount_pct
FROM sales
GROUP BY ALL
