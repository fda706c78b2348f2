-- open: low_cut, high_cut, customer_value_segment
SELECT customer_id, total(net_revenue) AS total_spend FROM sales GROUP BY ALL
