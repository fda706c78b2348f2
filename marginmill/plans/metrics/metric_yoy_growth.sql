SELECT m.year, m.month, m.month_name, m.month_start_date, m.year_month_key,
    m.net AS net_revenue, y.net AS prior_year_revenue, m.profit AS gross_profit, y.profit AS prior_year_profit,
    m.order_count, y.order_count AS prior_year_orders, m.aov AS average_order_value, y.aov AS prior_year_aov,
    growth(m.net, y.net) AS revenue_yoy_growth_pct, growth(m.profit, y.profit) AS profit_yoy_growth_pct,
    growth(m.order_count, y.order_count) AS orders_yoy_growth_pct, growth(m.aov, y.aov) AS aov_yoy_growth_pct
FROM months m LEFT JOIN months y ON y.year_month_key = m.year_month_key - 100
