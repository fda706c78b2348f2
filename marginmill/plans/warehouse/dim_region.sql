-- open: region_key
SELECT * EXCLUDE (received_at) FROM staged_regions
