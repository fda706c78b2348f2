WITH forms(form, shape) AS (
    VALUES ('yyyy-MM-dd', '9999-99-99'), ('yyyy/MM/dd', '9999/99/99'), ('dd.MM.yyyy', '99.99.9999'),
        ('yyyyMMdd', '99999999'), ('yyyy-MM-dd HH:mm:ss', '9999-99-99 99:99:99')
),
parsed AS (
    SELECT r.*, form,
        try_strptime(tidy(order_date), ['%Y-%m-%d', '%Y/%m/%d', '%d.%m.%Y', '%Y%m%d', '%Y-%m-%d %H:%M:%S']) AS moment,
        form IS NOT NULL AND year(moment) BETWEEN 1900 AND 2099 AS is_day
    FROM raw_orders r LEFT JOIN forms ON shape = regexp_replace(tidy(order_date), '\d', '9', 'g')
)
SELECT DISTINCT ON (order_id) * EXCLUDE (received_at)
FROM (
    SELECT upper(tidy(order_id)) AS order_id, upper(tidy(customer_id)) AS customer_id,
        CASE WHEN is_day THEN moment::DATE END AS order_date, upper(tidy(region_id)) AS region_id,
        CASE WHEN is_day THEN form END AS date_form, received_at
    FROM parsed
)
WHERE order_id IS NOT NULL
ORDER BY received_at DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
    region_id DESC NULLS LAST, date_form DESC NULLS LAST
