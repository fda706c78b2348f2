-- open: product_id, weight
SELECT category, unnest(range(1, 1001))::INT AS draw_no
FROM (
    SELECT DISTINCT category
    FROM staged_lines JOIN staged_products USING (product_id)
    GROUP BY category, product_id
    HAVING sum(quantity) > 0
)
