SELECT *,
    orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM staged_lines) / (orders_a * orders_b) AS lift
FROM basket_pairs
