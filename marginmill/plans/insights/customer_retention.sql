WITH visits AS (
    SELECT DISTINCT customer_id, month_start_date AS visited FROM sales
),
counts AS (
    SELECT v.visited AS month_start_date, count(*) AS buyers,
        count(*) FILTER (
            NOT EXISTS (SELECT 1 FROM visits e WHERE e.customer_id = v.customer_id AND e.visited < v.visited)
        ) AS new_buyers,
        CASE WHEN v.visited < (SELECT max(visited) FROM visits) THEN count(n.visited) END AS retained_buyers
    FROM visits v
    LEFT JOIN visits n ON n.customer_id = v.customer_id AND n.visited = v.visited + INTERVAL 1 MONTH
    GROUP BY v.visited
)
SELECT *, pct(retained_buyers, buyers) AS retention_pct FROM counts
