WITH losers AS (
    SELECT product_id, total(gross_profit) AS own_profit FROM sales GROUP BY ALL HAVING own_profit < 0
)
SELECT product_id, own_profit, count(DISTINCT own.order_id) AS order_count,
    order_count - count(DISTINCT other.order_id) AS solo_orders,
    coalesce(total(other.net), 0) AS attached_revenue, coalesce(total(other.profit), 0) AS attached_profit,
    own_profit + attached_profit > 0 AS pays_off
FROM (SELECT DISTINCT product_id, order_id FROM sales) own
JOIN losers USING (product_id)
LEFT JOIN (SELECT order_id, product_id AS item, net_revenue AS net, gross_profit AS profit FROM sales) other
    ON other.order_id = own.order_id AND other.item <> own.product_id
GROUP BY product_id, own_profit
