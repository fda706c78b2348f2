SELECT region_id, coalesce(strftime(month_start_date, '%Y-%m'), 'all') AS period_label, region_name,
    total(net_revenue) AS net_revenue, total(gross_profit) AS gross_profit,
    total(discount_amount) AS total_discount_amount, pct(sum(gross_profit), sum(net_revenue)) AS profit_margin_pct
FROM sales
GROUP BY region_id, region_name, ROLLUP (month_start_date)
HAVING sum(sales.gross_profit) < 0
