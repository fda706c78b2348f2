SELECT year, month, month_name, month_start_date, year_month_key, gross AS gross_revenue,
    discount AS total_discount_amount, net AS net_revenue, cost AS total_cogs, profit AS gross_profit,
    order_count, customer_count, lines AS order_line_count, units AS units_sold
FROM months
