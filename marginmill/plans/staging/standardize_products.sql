SELECT DISTINCT ON (product_id) product_id, product_name, category, unit_cost, unit_price,
    coalesce(unit_cost < 0, true) AS bad_cost,
    category IS NULL AS bad_category,
    coalesce(unit_cost > unit_price, false) AS cost_above_price
FROM clean_products
WHERE product_id IS NOT NULL
ORDER BY received_at DESC, product_name DESC NULLS LAST, category DESC NULLS LAST,
    unit_cost DESC NULLS LAST, unit_price DESC NULLS LAST
