SELECT product_id, row_number() OVER (ORDER BY sum(profit), product_id)::INT AS place, product_name,
    total(profit) AS gross_profit, total(net) AS net_revenue, sum(quantity)::BIGINT AS units,
    count(*) OVER () AS loss_making_products
FROM wide
GROUP BY product_id, product_name
HAVING sum(profit) < 0
QUALIFY place <= 5
