SELECT year, month, month_name, month_start_date, year_month_key, net AS net_revenue, order_count,
    aov AS average_order_value, ratio(profit, order_count) AS average_profit_per_order,
    ratio(units, order_count) AS average_units_per_order
FROM months
