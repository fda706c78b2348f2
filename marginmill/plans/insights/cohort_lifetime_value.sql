WITH members AS (
    SELECT customer_id, min(month_start_date) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sales
    GROUP BY customer_id
),
activity AS (
    SELECT cohort_month, datediff('month', cohort_month, month_start_date)::INT AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers, pct(active_customers, cohort_size) AS active_pct,
        total(net_revenue) AS net_revenue, total(gross_profit) AS gross_profit
    FROM sales JOIN members USING (customer_id)
    GROUP BY cohort_month, months_since, cohort_size
)
SELECT *, ratio(sum(net_revenue) OVER so_far, cohort_size) AS revenue_per_customer,
    ratio(sum(gross_profit) OVER so_far, cohort_size) AS profit_per_customer
FROM activity
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY months_since)
