SELECT DISTINCT ON (region_id) * EXCLUDE (received_at)
FROM (
    SELECT region_id,
        tidy(regexp_replace(region_name, '[ \t\r\n]+', ' ', 'g')) AS region_name,
        tidy(regexp_replace(country, '[ \t\r\n]+', ' ', 'g')) AS country, received_at
    FROM clean_regions
)
WHERE region_id IS NOT NULL
ORDER BY received_at DESC, region_name DESC NULLS LAST, country DESC NULLS LAST
