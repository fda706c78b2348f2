SELECT *, CASE
    WHEN gross_profit > 0 AND profit_margin_pct >= 25 THEN 'invest'
    WHEN gross_profit >= 0 THEN 'keep'
    WHEN profit_margin_pct <= -10 THEN 'discontinue'
    ELSE 'review'
END AS advice
FROM (
    SELECT product_id, category, total(net_revenue) AS net_revenue, total(gross_profit) AS gross_profit,
        pct(sum(gross_profit), sum(net_revenue)) AS profit_margin_pct
    FROM sales
    GROUP BY ALL
)
