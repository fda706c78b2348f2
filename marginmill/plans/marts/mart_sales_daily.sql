SELECT order_date, region_id, channel, total(net_revenue) AS net_revenue, total(gross_profit) AS gross_profit,
    sum(quantity)::BIGINT AS units_sold, count(DISTINCT order_id) AS order_count
FROM sales
GROUP BY ALL
