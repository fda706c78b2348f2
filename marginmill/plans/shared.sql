-- Cleaned rows with their fault as [reason, column], staged rows, and the sales built from them.
WITH clean_regions AS (
    SELECT *, CASE
        WHEN region_id IS NULL THEN ['missing_value', 'region_id']
        WHEN region_name IS NULL THEN ['missing_value', 'region_name']
        WHEN country IS NULL THEN ['missing_value', 'country']
        WHEN length(region_id) > 20 THEN ['oversize', 'region_id']
        WHEN length(region_name) > 100 THEN ['oversize', 'region_name']
        WHEN length(country) > 100 THEN ['oversize', 'country']
    END AS fault
    FROM (
        SELECT upper(tidy(region_id)) AS region_id, tidy(region_name) AS region_name,
            tidy(country) AS country, received_at
        FROM raw_regions
    )
),
clean_products AS (
    SELECT *, CASE
        WHEN product_id IS NULL THEN ['missing_value', 'product_id']
        WHEN product_name IS NULL THEN ['missing_value', 'product_name']
        WHEN category IS NULL THEN ['missing_value', 'category']
        WHEN unit_cost IS NULL THEN ['missing_value', 'unit_cost']
        WHEN unit_price IS NULL THEN ['missing_value', 'unit_price']
        WHEN length(product_id) > 20 THEN ['oversize', 'product_id']
        WHEN length(product_name) > 200 THEN ['oversize', 'product_name']
        WHEN length(category) > 50 THEN ['oversize', 'category']
    END AS fault
    FROM (
        SELECT upper(tidy(product_id)) AS product_id, tidy(product_name) AS product_name,
            tidy(category) AS category, half_even(unit_cost) AS unit_cost,
            half_even(unit_price) AS unit_price, received_at
        FROM raw_products
    )
),
clean_customers AS (
    SELECT *, CASE
        WHEN join_date IS NULL THEN ['bad_date', 'join_date']
        WHEN customer_id IS NULL THEN ['missing_value', 'customer_id']
        WHEN customer_name IS NULL THEN ['missing_value', 'customer_name']
        WHEN segment IS NULL THEN ['missing_value', 'segment']
        WHEN length(customer_id) > 20 THEN ['oversize', 'customer_id']
        WHEN length(customer_name) > 200 THEN ['oversize', 'customer_name']
        WHEN length(segment) > 50 THEN ['oversize', 'segment']
    END AS fault
    FROM (
        SELECT upper(tidy(customer_id)) AS customer_id, tidy(customer_name) AS customer_name,
            tidy(segment) AS segment, iso_day(tidy(join_date)) AS join_date, received_at
        FROM raw_customers
    )
),
clean_orders AS (
    SELECT *, CASE
        WHEN order_date IS NULL THEN ['bad_date', 'order_date']
        WHEN order_id IS NULL THEN ['missing_value', 'order_id']
        WHEN customer_id IS NULL THEN ['missing_value', 'customer_id']
        WHEN region_id IS NULL THEN ['missing_value', 'region_id']
        WHEN length(order_id) > 20 THEN ['oversize', 'order_id']
        WHEN length(customer_id) > 20 THEN ['oversize', 'customer_id']
        WHEN length(region_id) > 20 THEN ['oversize', 'region_id']
    END AS fault
    FROM (
        SELECT upper(tidy(order_id)) AS order_id, upper(tidy(customer_id)) AS customer_id,
            iso_day(tidy(order_date)) AS order_date, upper(tidy(region_id)) AS region_id,
            coalesce(tidy(channel), 'Unknown') AS channel, received_at
        FROM raw_orders
    )
),
clean_lines AS (
    SELECT *, CASE
        WHEN order_line_id IS NULL THEN ['missing_value', 'order_line_id']
        WHEN order_id IS NULL THEN ['missing_value', 'order_id']
        WHEN product_id IS NULL THEN ['missing_value', 'product_id']
        WHEN quantity IS NULL THEN ['missing_value', 'quantity']
        WHEN unit_price IS NULL THEN ['missing_value', 'unit_price']
        WHEN unit_cost IS NULL THEN ['missing_value', 'unit_cost']
        WHEN length(order_line_id) > 20 THEN ['oversize', 'order_line_id']
        WHEN length(order_id) > 20 THEN ['oversize', 'order_id']
        WHEN length(product_id) > 20 THEN ['oversize', 'product_id']
        WHEN discount_percent IS NULL THEN ['oversize', 'discount_percent']
    END AS fault
    FROM (
        SELECT upper(tidy(order_line_id)) AS order_line_id, upper(tidy(order_id)) AS order_id,
            upper(tidy(product_id)) AS product_id, quantity, half_even(unit_price) AS unit_price,
            try_cast(coalesce(half_even(discount_percent), 0) AS DECIMAL(5,2)) AS discount_percent,
            half_even(unit_cost) AS unit_cost, received_at, r.discount_percent IS NULL AS defaulted
        FROM raw_order_lines r
    )
),
clean_discounts AS (
    SELECT upper(tidy(discount_id)) AS discount_id, upper(tidy(order_line_id)) AS order_line_id,
        tidy(discount_type) AS discount_type, half_even(discount_amount) AS discount_amount, received_at
    FROM raw_discounts
),
clean_rows AS (
    SELECT 'regions' AS source_name, region_id AS record_id, fault, received_at,
        [region_name, country] AS content
    FROM clean_regions
    UNION ALL
    SELECT 'products', product_id, fault, received_at,
        [product_name, category, unit_cost::TEXT, unit_price::TEXT]
    FROM clean_products
    UNION ALL
    SELECT 'customers', customer_id, fault, received_at, [customer_name, segment, join_date::TEXT]
    FROM clean_customers
    UNION ALL
    SELECT 'orders', order_id, fault, received_at, [customer_id, order_date::TEXT, region_id, channel]
    FROM clean_orders
    UNION ALL
    SELECT 'order_lines', order_line_id, fault, received_at,
        [order_id, product_id, quantity::TEXT, unit_price::TEXT, discount_percent::TEXT, unit_cost::TEXT]
    FROM clean_lines
),
source_names AS (
    SELECT unnest(['regions', 'products', 'customers', 'orders', 'order_lines']) AS source_name
),
staged_regions AS (
    SELECT DISTINCT ON (region_id) * EXCLUDE (fault) FROM clean_regions WHERE fault IS NULL
    ORDER BY received_at DESC, region_name DESC, country DESC
),
staged_products AS (
    SELECT DISTINCT ON (product_id) * EXCLUDE (fault) FROM clean_products WHERE fault IS NULL
    ORDER BY received_at DESC, product_name DESC, category DESC, unit_cost DESC, unit_price DESC
),
staged_customers AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (fault) FROM clean_customers WHERE fault IS NULL
    ORDER BY received_at DESC, customer_name DESC, segment DESC, join_date DESC
),
staged_orders AS (
    SELECT DISTINCT ON (order_id) * EXCLUDE (fault) FROM clean_orders WHERE fault IS NULL
    ORDER BY received_at DESC, customer_id DESC, order_date DESC, region_id DESC, channel DESC
),
staged_lines AS (
    SELECT DISTINCT ON (order_line_id) * EXCLUDE (fault, defaulted) FROM clean_lines WHERE fault IS NULL
    ORDER BY received_at DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC,
        discount_percent DESC, unit_cost DESC
),
staged_discounts AS (
    SELECT DISTINCT ON (discount_id) * FROM clean_discounts
    WHERE length(discount_id) <= 20 AND length(order_line_id) <= 20 AND length(discount_type) <= 50
        AND discount_amount IS NOT NULL
    ORDER BY received_at DESC, order_line_id DESC, discount_type DESC, discount_amount DESC
),
priced_lines AS (
    SELECT * EXCLUDE (received_at),
        quantity * unit_price::DECIMAL(24,2) AS gross,
        gross * discount_percent * 0.01 AS discount,
        gross - discount AS net,
        quantity * unit_cost::DECIMAL(24,2) AS cost,
        net - cost AS profit
    FROM staged_lines
),
wide AS (
    SELECT l.*, p.product_name, p.category, o.customer_id, c.segment, o.order_date, o.channel,
        o.region_id, r.region_name, r.country
    FROM priced_lines l
    JOIN staged_products p USING (product_id)
    JOIN staged_orders o USING (order_id)
    JOIN staged_customers c USING (customer_id)
    LEFT JOIN staged_regions r USING (region_id)
),
sales AS (
    SELECT * EXCLUDE (gross, discount, net, cost, profit),
        try_cast(round(gross, 2) AS DECIMAL(14,2)) AS gross_revenue,
        try_cast(round(discount, 2) AS DECIMAL(14,2)) AS discount_amount,
        try_cast(round(net, 2) AS DECIMAL(14,2)) AS net_revenue,
        try_cast(round(cost, 2) AS DECIMAL(14,2)) AS cogs,
        try_cast(round(profit, 2) AS DECIMAL(14,2)) AS gross_profit,
        year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, month(order_date)::INT AS month,
        monthname(order_date) AS month_name, date_trunc('month', order_date)::DATE AS month_start_date,
        strftime(order_date, '%Y%m')::INT AS year_month_key,
        CASE
            WHEN discount_percent > 20 THEN '20%+'
            WHEN discount_percent > 10 THEN '10-20%'
            WHEN discount_percent > 5 THEN '5-10%'
            ELSE '0-5%'
        END AS discount_band
    FROM wide
    WHERE region_name IS NOT NULL
        AND greatest(abs(gross), abs(discount), abs(net), abs(cost), abs(profit)) < 999999999999.995
),
months AS (
    SELECT year, month, month_name, month_start_date, year_month_key,
        total(gross_revenue) AS gross, total(discount_amount) AS discount, total(net_revenue) AS net,
        total(cogs) AS cost, total(gross_profit) AS profit, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS customer_count, count(*) AS lines, sum(quantity)::BIGINT AS units,
        ratio(sum(net_revenue), count(DISTINCT order_id)) AS aov
    FROM sales
    GROUP BY ALL
),
table_sizes AS (
    SELECT 'stg_regions' AS table_name, count(*) AS row_count FROM staged_regions
    UNION ALL SELECT 'stg_products', count(*) FROM staged_products
    UNION ALL SELECT 'stg_customers', count(*) FROM staged_customers
    UNION ALL SELECT 'stg_orders', count(*) FROM staged_orders
    UNION ALL SELECT 'stg_order_lines', count(*) FROM staged_lines
    UNION ALL SELECT 'dim_region', count(*) FROM staged_regions
    UNION ALL SELECT 'dim_product', count(*) FROM staged_products
    UNION ALL SELECT 'dim_customer', count(*) FROM staged_customers
    UNION ALL SELECT 'dim_date', count(DISTINCT order_date) FROM staged_orders
    UNION ALL SELECT 'fact_sales', count(*) FROM sales
),
orphans AS (
    SELECT 'stg_orders' AS child_table, order_id AS record_id, 'customer_id' AS column_name,
        customer_id AS missing_id
    FROM staged_orders ANTI JOIN staged_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_orders', order_id, 'region_id', region_id
    FROM staged_orders ANTI JOIN staged_regions USING (region_id)
    UNION ALL
    SELECT 'stg_order_lines', order_line_id, 'order_id', order_id
    FROM staged_lines ANTI JOIN staged_orders USING (order_id)
    UNION ALL
    SELECT 'stg_order_lines', order_line_id, 'product_id', product_id
    FROM staged_lines ANTI JOIN staged_products USING (product_id)
),
mart_rows AS (
    SELECT 'mart_monthly_trends' AS mart_name, sum(net_revenue) AS net, sum(gross_profit) AS profit
    FROM sales GROUP BY month_start_date
    UNION ALL
    SELECT 'mart_product_profitability', sum(net_revenue), sum(gross_profit)
    FROM sales GROUP BY product_id, month_start_date
    UNION ALL
    SELECT 'mart_region_profitability', sum(net_revenue), sum(gross_profit)
    FROM sales GROUP BY region_id, month_start_date
    UNION ALL
    SELECT 'mart_customer_profitability', sum(net_revenue), sum(gross_profit)
    FROM sales GROUP BY customer_id
    UNION ALL
    SELECT 'mart_discount_impact', sum(net_revenue), sum(gross_profit)
    FROM sales GROUP BY month_start_date, discount_band, category
    UNION ALL
    SELECT 'mart_loss_making_products', sum(net_revenue), sum(gross_profit)
    FROM sales GROUP BY product_id HAVING sum(gross_profit) < 0
    UNION ALL
    SELECT 'mart_loss_making_products_monthly', sum(net_revenue), sum(gross_profit)
    FROM sales GROUP BY product_id, month_start_date HAVING sum(gross_profit) < 0
),
basket_items AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (SELECT DISTINCT order_id, product_id FROM staged_lines)
),
basket_pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
        a.product_orders AS orders_a, b.product_orders AS orders_b
    FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 5
)
