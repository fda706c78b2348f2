WITH curve AS (
    SELECT customer_id, row_number() OVER best_first AS place, profit AS gross_profit,
        (sum(profit) OVER best_first)::DECIMAL(24,2) AS cumulative_profit
    FROM (SELECT customer_id, total(gross_profit) AS profit FROM sales GROUP BY ALL)
    WINDOW best_first AS (ORDER BY profit DESC, customer_id)
)
SELECT *, pct(place, count(*) OVER ()) AS customer_pct,
    pct(cumulative_profit, sum(gross_profit) OVER ()) AS cumulative_profit_pct
FROM curve
