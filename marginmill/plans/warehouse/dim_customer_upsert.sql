-- open: customer_key, previous_key
WITH early AS (
    SELECT DISTINCT ON (customer_id) * FROM clean_customers WHERE fault IS NULL AND received_at < '2025-07-01'
    ORDER BY received_at DESC, customer_name DESC, segment DESC, join_date DESC
)
SELECT customer_id, a.customer_name, a.segment, a.join_date,
    CASE
        WHEN b.segment IS NULL THEN 'insert'
        WHEN (a.customer_name, a.segment, a.join_date) = (b.customer_name, b.segment, b.join_date) THEN 'unchanged'
        ELSE 'update'
    END AS merge_action
FROM staged_customers a LEFT JOIN early b USING (customer_id)
