WITH granted AS (SELECT order_line_id, sum(discount_amount) AS amount FROM staged_discounts GROUP BY ALL),
lines AS (
    SELECT category, month_start_date, net_revenue AS net, gross_profit AS profit, coalesce(amount, 0) AS rebate
    FROM sales LEFT JOIN granted USING (order_line_id)
)
SELECT category, month_start_date, count(*) AS order_line_count, count(*) FILTER (rebate <> 0) AS rebated_lines,
    count(*) FILTER (profit >= 0 AND profit < rebate) AS lines_turned_loss,
    total(net) AS net_revenue, total(profit) AS gross_profit, total(rebate) AS rebate_amount,
    total(profit - rebate) AS profit_after_rebates, pct(sum(profit - rebate), sum(net - rebate)) AS margin_after_pct
FROM lines
GROUP BY ALL
