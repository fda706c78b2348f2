WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM basket_pairs
    WHERE orders_together * (SELECT count(DISTINCT order_id) FROM staged_lines) >= 3 * orders_a * orders_b
),
earned AS (
    SELECT product_id, total(round(profit, 2)) AS product_profit FROM priced_lines GROUP BY ALL
),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM earned
    UNION
    SELECT there, origin FROM reached JOIN links ON here = product_id WHERE origin < there
)
SELECT product_id, group_id, count(*) OVER bundle AS group_size, product_profit,
    (sum(product_profit) OVER bundle)::DECIMAL(24,2) AS group_profit
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL) JOIN earned USING (product_id)
WINDOW bundle AS (PARTITION BY group_id)
