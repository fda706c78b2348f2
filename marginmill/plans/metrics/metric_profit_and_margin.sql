SELECT (4 - bit_count(grouping(year, quarter, country, region_id)))::INT AS detail_level,
    year, quarter, country, region_id, total(gross_revenue) AS gross_revenue,
    total(discount_amount) AS total_discount_amount, total(net_revenue) AS net_revenue,
    total(cogs) AS total_cogs, total(gross_profit) AS gross_profit,
    pct(sum(gross_profit), sum(net_revenue)) AS profit_margin_pct
FROM sales
GROUP BY ROLLUP (year, quarter, country, region_id)
HAVING count(*) > 0
