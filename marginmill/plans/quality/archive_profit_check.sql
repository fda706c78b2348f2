WITH measures AS (
    SELECT unnest(['gross_revenue', 'discount_amount', 'net_revenue', 'cogs', 'gross_profit']) AS measure_name,
        unnest(range(5)) AS position
),
deviations AS (
    SELECT unnest(range(5)) AS position, abs(unnest([
        gross_revenue - quantity * unit_price::DECIMAL(20,2),
        discount_amount - gross_revenue::DECIMAL(20,2) * discount_percent * 0.01,
        net_revenue - gross_revenue + discount_amount,
        cogs - quantity * unit_cost::DECIMAL(20,2),
        gross_profit - net_revenue + cogs
    ])) AS deviation
    FROM archived_fact
)
SELECT measure_name, count(deviation) AS checked_rows, count(*) FILTER (deviation > 0.02) AS issue_count,
    max(deviation)::DECIMAL(28,6) AS max_deviation, issue_count = 0 AS passed
FROM measures LEFT JOIN deviations USING (position)
GROUP BY measure_name
