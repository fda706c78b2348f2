-- open: product_key
SELECT * EXCLUDE (received_at) FROM staged_products
