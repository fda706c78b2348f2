WITH views(view_name, column_count) AS (
    VALUES ('vw_metric_sales_monthly', 14), ('vw_metric_revenue', 14), ('vw_metric_profit_margin', 15),
        ('vw_metric_aov', 10), ('vw_metric_mom_growth', 17), ('vw_metric_yoy_growth', 17),
        ('mart_monthly_trends', 26), ('mart_product_profitability', 22), ('mart_region_profitability', 21),
        ('mart_customer_profitability', 21), ('mart_discount_impact', 17), ('mart_loss_making_products', 19),
        ('mart_loss_making_products_monthly', 15)
)
SELECT view_name, count(net) AS row_count, column_count, coalesce(total(net), 0) AS net_revenue
FROM views LEFT JOIN mart_rows ON mart_name = if(view_name LIKE 'vw%', 'mart_monthly_trends', view_name)
GROUP BY ALL
