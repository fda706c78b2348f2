-- open: customer_key
SELECT * EXCLUDE (received_at) FROM staged_customers
