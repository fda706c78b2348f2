WITH fact_keys AS (
    SELECT unnest(['order_line_id', 'order_id', 'date_key', 'customer_key', 'product_key', 'region_key']) AS name,
        unnest([order_line_id, order_id, date_key::TEXT, customer_key::TEXT, product_key::TEXT, region_key::TEXT])
            AS value
    FROM archived_fact
),
known_keys AS (
    SELECT dim_name || '_key' AS name, member_key::TEXT AS value FROM archived_dim_keys WHERE dim_name <> 'date'
    UNION ALL
    SELECT 'date_key', strftime(d, '%Y%m%d') FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 DAY) t(d)
),
issues AS (
    SELECT 'duplicate_key' AS check_name, 'fact.order_line_id' AS target
    FROM archived_fact GROUP BY order_line_id HAVING count(*) > 1
    UNION ALL
    SELECT 'duplicate_key', dim_name || '.member_key'
    FROM archived_dim_keys GROUP BY dim_name, member_key HAVING count(*) > 1
    UNION ALL
    SELECT 'duplicate_key', dim_name || '.natural_id'
    FROM archived_dim_keys GROUP BY dim_name, natural_id HAVING count(*) > 1
    UNION ALL
    SELECT 'null_key', 'fact.' || name FROM fact_keys WHERE value IS NULL
    UNION ALL
    SELECT 'foreign_key', 'fact.' || name FROM fact_keys ANTI JOIN known_keys USING (name, value)
),
checks AS (
    SELECT 'duplicate_key' AS check_name, unnest([
        'fact.order_line_id', 'customer.member_key', 'customer.natural_id', 'product.member_key',
        'product.natural_id', 'region.member_key', 'region.natural_id'
    ]) AS target
    UNION ALL
    SELECT 'null_key',
        'fact.' || unnest(['order_line_id', 'order_id', 'date_key', 'customer_key', 'product_key', 'region_key'])
    UNION ALL
    SELECT 'foreign_key', 'fact.' || unnest(['date_key', 'customer_key', 'product_key', 'region_key'])
)
SELECT check_name, target, count(issues.target) AS issue_count, issue_count = 0 AS passed
FROM checks LEFT JOIN issues USING (check_name, target)
GROUP BY check_name, target
