SELECT year, month, month_name, month_start_date, year_month_key, net AS net_revenue, profit AS gross_profit,
    gross AS gross_revenue, cost AS total_cogs, discount AS total_discount_amount,
    pct(profit, net) AS profit_margin_pct, pct(discount, gross) AS discount_rate_pct,
    pct(cost, net) AS cogs_pct_of_revenue, order_count, customer_count
FROM months
