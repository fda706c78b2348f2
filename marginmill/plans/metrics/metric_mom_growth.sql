SELECT m.year, m.month, m.month_name, m.month_start_date, m.year_month_key,
    m.net AS net_revenue, p.net AS prior_month_revenue, m.profit AS gross_profit, p.profit AS prior_month_profit,
    m.order_count, p.order_count AS prior_month_orders, m.aov AS average_order_value, p.aov AS prior_month_aov,
    growth(m.net, p.net) AS revenue_mom_growth_pct, growth(m.profit, p.profit) AS profit_mom_growth_pct,
    growth(m.order_count, p.order_count) AS orders_mom_growth_pct, growth(m.aov, p.aov) AS aov_mom_growth_pct
FROM months m ASOF LEFT JOIN months p ON m.year_month_key > p.year_month_key
