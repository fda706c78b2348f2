WITH entries AS (
    SELECT month_start_date, category, net_revenue, gross_profit FROM sales
    UNION ALL BY NAME
    SELECT date_trunc('month', budget_month)::DATE AS month_start_date, tidy(category) AS category,
        budget_revenue, budget_profit
    FROM budget_lines
),
sums AS (
    SELECT month_start_date, category,
        coalesce(total(net_revenue), 0) AS actual_revenue, total(budget_revenue) AS budget_revenue,
        coalesce(total(gross_profit), 0) AS actual_profit, total(budget_profit) AS budget_profit
    FROM entries
    WHERE month_start_date IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT month_start_date, category, actual_revenue, budget_revenue,
    (actual_revenue - budget_revenue)::DECIMAL(24,2) AS revenue_variance,
    growth(actual_revenue, budget_revenue) AS revenue_variance_pct, actual_profit, budget_profit,
    (actual_profit - budget_profit)::DECIMAL(24,2) AS profit_variance,
    growth(actual_profit, budget_profit) AS profit_variance_pct
FROM sums
