SELECT region_name, row_number() OVER (ORDER BY sum(net) DESC, region_name)::INT AS place,
    total(net) AS net_revenue, total(profit) AS gross_profit, pct(sum(profit), sum(net)) AS margin_pct
FROM wide
WHERE region_name IS NOT NULL
GROUP BY region_name
QUALIFY place <= 5
