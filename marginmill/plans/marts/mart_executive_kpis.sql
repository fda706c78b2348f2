SELECT m.year, m.month, m.month_start_date, m.net AS net_revenue, m.profit AS gross_profit,
    pct(m.profit, m.net) AS profit_margin_pct, m.order_count, m.aov AS average_order_value,
    p.net AS prior_month_revenue, p.profit AS prior_month_profit,
    y.net AS prior_year_revenue, y.profit AS prior_year_profit,
    (SELECT total(e.net) FROM months e WHERE e.year = m.year AND e.month <= m.month) AS ytd_revenue,
    (SELECT total(e.profit) FROM months e WHERE e.year = m.year AND e.month <= m.month) AS ytd_profit
FROM months m
ASOF LEFT JOIN months p ON m.year_month_key > p.year_month_key
LEFT JOIN months y ON y.year_month_key = m.year_month_key - 100
