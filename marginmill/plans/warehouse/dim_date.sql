SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
    day(d)::INT AS day_of_month, dayofweek(d)::INT + 1 AS day_of_week, dayname(d) AS day_name,
    (isodow(d) >= 6)::INT AS is_weekend
FROM (SELECT DISTINCT order_date AS d FROM staged_orders)
