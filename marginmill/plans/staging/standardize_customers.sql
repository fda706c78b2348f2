SELECT DISTINCT ON (customer_id) * EXCLUDE (received_at)
FROM (
    SELECT upper(tidy(customer_id)) AS customer_id,
        coalesce(tidy(regexp_replace(customer_name, '[ \t\r\n]+', ' ', 'g')), 'Unknown') AS customer_name,
        coalesce(array_to_string([
            upper(word[1]) || lower(word[2:])
            FOR word IN string_split(tidy(regexp_replace(segment, '[ \t\r\n]+', ' ', 'g')), ' ')
        ], ' '), 'Unknown') AS segment,
        iso_day(tidy(join_date)) AS join_date, received_at
    FROM raw_customers
)
WHERE customer_id IS NOT NULL
ORDER BY received_at DESC, customer_name DESC, segment DESC, join_date DESC NULLS LAST
