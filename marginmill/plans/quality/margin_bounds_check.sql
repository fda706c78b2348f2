SELECT order_line_id, order_id, product_id, net_revenue, gross_profit,
    pct(gross_profit, net_revenue) AS margin_pct, if(margin_pct < 0, 'below', 'above') AS breach
FROM sales
WHERE abs(margin_pct) > 100
