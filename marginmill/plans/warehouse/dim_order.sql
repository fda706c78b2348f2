-- open: order_key, channel_key
SELECT * EXCLUDE (received_at) FROM staged_orders
