-- The region dimension after all deliveries.
SELECT region, row_number() OVER (ORDER BY first_batch NULLS FIRST, region)::INTEGER AS region_id,
       population, avg_income, first_batch
FROM (
    SELECT *, first_value(batch_no) OVER versions AS first_batch
    FROM (
        SELECT region, population, avg_income, NULL AS batch_no, NULL AS update_id
        FROM valid_regions
        UNION
        SELECT trim(region, ' '), population, avg_income, batch_no, update_id
        FROM region_updates
        WHERE region IS NOT NULL AND population > 0 AND avg_income >= 0
    )
    WINDOW versions AS (PARTITION BY region ORDER BY batch_no NULLS FIRST, update_id)
    QUALIFY lead(region) OVER versions IS NULL
)
