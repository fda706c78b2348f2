-- open: p25, p50, p90, p99
SELECT year, channel, count(DISTINCT order_id) AS order_count FROM sales GROUP BY ALL
