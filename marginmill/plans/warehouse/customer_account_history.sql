WITH stamped AS (
    SELECT DISTINCT ON (customer_id, received_at) * FROM clean_customers WHERE fault IS NULL
    ORDER BY customer_name DESC, segment DESC, join_date DESC
),
changes AS (
    SELECT * FROM stamped
    QUALIFY (customer_name, segment, join_date) IS DISTINCT FROM
        lag((customer_name, segment, join_date)) OVER (PARTITION BY customer_id ORDER BY received_at)
),
versions AS (
    SELECT customer_id, (row_number() OVER account)::INT AS version_no, customer_name, segment, join_date,
        received_at AS valid_from, lead(received_at) OVER account AS valid_to
    FROM changes WINDOW account AS (PARTITION BY customer_id ORDER BY received_at)
),
credited AS (
    SELECT customer_id, order_line_id, order_id, net_revenue AS net, gross_profit AS profit,
        max(if(valid_from::DATE <= order_date, version_no, 1)) AS version_no
    FROM sales JOIN versions USING (customer_id)
    GROUP BY ALL
)
SELECT versions.*, count(DISTINCT order_id) AS order_count,
    coalesce(total(net), 0) AS net_revenue, coalesce(total(profit), 0) AS gross_profit
FROM versions LEFT JOIN credited USING (customer_id, version_no)
GROUP BY ALL
