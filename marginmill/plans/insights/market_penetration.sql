WITH buyers AS (
    SELECT region_id, customer_id, count(DISTINCT order_id) AS placed FROM sales GROUP BY ALL
),
counts AS (
    SELECT region_id, region_name, country, count(customer_id) AS buyers,
        count(*) FILTER (placed > 1) AS repeat_buyers, (SELECT count(*) FROM staged_customers) AS all_customers
    FROM staged_regions LEFT JOIN buyers USING (region_id)
    GROUP BY region_id, region_name, country
)
SELECT *, pct(buyers, all_customers) AS penetration_pct FROM counts
