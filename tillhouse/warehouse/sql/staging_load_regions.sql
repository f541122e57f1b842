SELECT line_id, status, region, population, income::DECIMAL(10, 2) AS avg_income
FROM judged_region_lines
WHERE status = 'accepted'
UNION ALL BY NAME
SELECT line_id, status FROM judged_region_lines WHERE status != 'accepted'
