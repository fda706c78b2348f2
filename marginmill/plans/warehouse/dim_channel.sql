-- open: channel_key
SELECT DISTINCT channel FROM staged_orders
