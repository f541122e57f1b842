WITH orphans (relation, key_value, delivered) AS (
    SELECT 'store_region', trim(region, ' '),
           trim(region, ' ') IN (SELECT trim(region, ' ') FROM raw_regions)
    FROM raw_stores
    WHERE trim(region, ' ') NOT IN (SELECT region FROM valid_regions)
    UNION ALL
    SELECT 'sale_store', store_id::TEXT, store_id IN (SELECT store_id FROM raw_stores)
    FROM raw_store_days
    WHERE store_id NOT IN (SELECT store_id FROM known_stores)
    UNION ALL
    SELECT 'sale_date', sale_date::TEXT, false
    FROM raw_store_days
    WHERE year(sale_date) NOT BETWEEN 2015 AND 2030
)
SELECT relation, key_value, if(delivered, 'filtered', 'unknown') AS cause, count(*) AS row_count
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY ALL
