WITH marts AS (
    SELECT 'mart_' || unnest([
        'monthly_trends', 'product_profitability', 'region_profitability', 'customer_profitability',
        'discount_impact', 'loss_making_products', 'loss_making_products_monthly'
    ]) AS mart_name
)
SELECT mart_name, unnest(['csv', 'parquet']) AS file_format, count(net) AS row_count,
    coalesce(total(profit), 0) AS gross_profit, count(*) FILTER (net = 0) AS null_margin_rows
FROM marts LEFT JOIN mart_rows USING (mart_name)
GROUP BY mart_name
