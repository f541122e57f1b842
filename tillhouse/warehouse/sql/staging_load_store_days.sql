WITH judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN store_id NOT IN (SELECT store_id FROM judged_store_lines WHERE fault IS NULL)
                    THEN 'orphan'
                WHEN line_id > min(line_id) OVER (PARTITION BY fault, store_id, sale_date)
                    THEN 'duplicate'
                ELSE 'accepted' END AS status
    FROM parsed_day_lines
)
SELECT line_id, status, store_id, sale_date, revenue::DECIMAL(12, 2) AS revenue, transactions
FROM judged
WHERE status = 'accepted'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status != 'accepted'
