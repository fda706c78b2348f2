SELECT product_id, row_number() OVER (ORDER BY sum(quantity) DESC, product_id)::INT AS place, p.product_name,
    sum(quantity)::BIGINT AS units, total(net) AS net_revenue, total(profit) AS gross_profit,
    pct(p.unit_price - p.unit_cost, p.unit_price) AS catalog_margin_pct
FROM wide JOIN staged_products p USING (product_id)
GROUP BY product_id, p.product_name, p.unit_price, p.unit_cost
QUALIFY place <= 5
