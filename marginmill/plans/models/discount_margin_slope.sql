WITH points AS (
    SELECT category, discount_percent::DOUBLE AS x,
        greatest(-100, least(100, (gross_profit * 100)::BIGINT / (net_revenue * 100)::BIGINT * 100)) AS y
    FROM sales
    WHERE net_revenue > 0
)
SELECT category, count(*) AS order_line_count,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY category
