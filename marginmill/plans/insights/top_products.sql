SELECT product_id, category,
    row_number() OVER (PARTITION BY category ORDER BY sum(gross_profit) DESC, product_id)::INT AS place,
    product_name, total(net_revenue) AS net_revenue, total(gross_profit) AS gross_profit,
    sum(quantity)::BIGINT AS units_sold, pct(sum(gross_profit), sum(net_revenue)) AS profit_margin_pct
FROM sales
GROUP BY product_id, category, product_name
QUALIFY place <= 10
