WITH bands AS (
    SELECT category, discount_band, count(*) AS order_line_count, total(net_revenue) AS net_revenue,
        total(gross_profit) AS gross_profit, pct(sum(gross_profit), sum(net_revenue)) AS profit_margin_pct
    FROM sales
    GROUP BY discount_band, ROLLUP (category)
)
SELECT b.*, (b.profit_margin_pct - lowest.profit_margin_pct)::DECIMAL(24,2) AS margin_change_points
FROM bands b
LEFT JOIN bands lowest ON lowest.category IS NOT DISTINCT FROM b.category AND lowest.discount_band = '0-5%'
