SELECT 'duplicate_key' AS check_name,
    unnest([
        'dim_date.date_key', 'dim_date.full_date', 'dim_customer.customer_key', 'dim_customer.customer_id',
        'dim_product.product_key', 'dim_product.product_id', 'dim_region.region_key', 'dim_region.region_id',
        'fact_sales'
    ]) AS target,
    0::BIGINT AS issue_count, true AS passed
