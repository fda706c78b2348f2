WITH sums AS (
    SELECT category, year, month, total(net_revenue) AS net, total(gross_profit) AS profit FROM sales GROUP BY ALL
)
SELECT m.category, m.year, m.month, m.net AS net_revenue, y.net AS prior_year_revenue,
    m.profit AS gross_profit, y.profit AS prior_year_profit,
    growth(m.net, y.net) AS revenue_yoy_growth_pct, growth(m.profit, y.profit) AS profit_yoy_growth_pct
FROM sums m LEFT JOIN sums y ON (y.category, y.year, y.month) = (m.category, m.year - 1, m.month)
