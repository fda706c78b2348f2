SELECT segment, count(DISTINCT order_id) AS order_count, total(net) AS net_revenue, total(profit) AS gross_profit
FROM wide
GROUP BY ALL
