SELECT line_id, status, store_id, city, region, opening_date
FROM judged_store_lines
WHERE status = 'accepted'
UNION ALL BY NAME
SELECT line_id, status FROM judged_store_lines WHERE status != 'accepted'
