WITH sold AS (
    SELECT category, product_id, year, sum(quantity)::BIGINT AS units, total(gross_revenue) AS gross,
        total(gross_revenue - net_revenue) AS forgone, total(net_revenue - gross_profit) AS cost,
        total(gross_profit) AS profit
    FROM sales
    GROUP BY ALL
),
effects AS (
    SELECT category, year, coalesce(b.profit, 0) AS profit_before, coalesce(n.profit, 0) AS profit_now,
        coalesce(b.units > 0 AND n.units > 0, false) AS continued,
        n.gross - ratio(b.gross * n.units, b.units) AS by_price,
        ratio(b.forgone * n.units, b.units) - n.forgone AS by_discount,
        ratio(b.cost * n.units, b.units) - n.cost AS by_cost,
        profit_now - profit_before AS change
    FROM sold n FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM sold) b USING (category, product_id, year)
)
SELECT category, year, total(profit_before) AS prior_profit,
    total(if(continued, change - by_price - by_discount - by_cost, 0)) AS volume_effect,
    total(if(continued, by_price, 0)) AS price_effect, total(if(continued, by_discount, 0)) AS discount_effect,
    total(if(continued, by_cost, 0)) AS cost_effect, total(if(continued, 0, change)) AS range_effect,
    total(profit_now) AS gross_profit
FROM effects
WHERE year IN (SELECT year FROM sold) AND year - 1 IN (SELECT year FROM sold)
GROUP BY ALL
