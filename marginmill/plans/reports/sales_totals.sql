SELECT count(*) AS line_rows, total(gross) AS gross_revenue, total(net) AS net_revenue, total(cost) AS cogs,
    total(profit) AS gross_profit, pct(sum(profit), sum(net)) AS margin_pct,
    ratio(sum(discount_percent), count(*)) AS avg_discount_pct
FROM priced_lines
