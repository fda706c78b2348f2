-- open: forecast_revenue
WITH targets AS (
    SELECT category, unnest(range(-2, 4)) AS step
    FROM sales
    GROUP BY category
    HAVING min(month_start_date) < (SELECT max(month_start_date) FROM sales) - INTERVAL 2 MONTHS
)
SELECT category, month_start_date, if(step <= 0, 'backtest', 'forecast') AS row_kind,
    CASE WHEN step <= 0 THEN coalesce(total(net_revenue), 0) END AS actual_revenue
FROM (
    SELECT *, ((SELECT max(month_start_date) FROM sales) + to_months(step::INT))::DATE AS month_start_date
    FROM targets
)
LEFT JOIN sales USING (category, month_start_date)
GROUP BY category, month_start_date, step
