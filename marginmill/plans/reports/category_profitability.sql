SELECT category, row_number() OVER (ORDER BY sum(net) DESC, category)::INT AS place,
    total(net) AS net_revenue, total(profit) AS gross_profit, pct(sum(profit), sum(net)) AS margin_pct
FROM wide
GROUP BY category
