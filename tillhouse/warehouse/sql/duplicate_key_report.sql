WITH delivered (table_name, key_value, content) AS (
    SELECT 'raw_regions', trim(region, ' '), [population::TEXT, avg_income::TEXT]
    FROM raw_regions
    UNION ALL
    SELECT 'raw_stores', store_id::TEXT, [city, region, opening_date::TEXT]
    FROM raw_stores
    UNION ALL
    SELECT 'raw_store_days', store_id || '|' || sale_date, [revenue::TEXT, transactions::TEXT]
    FROM raw_store_days
    UNION ALL
    SELECT 'store_day_updates', store_id || '|' || sale_date, [revenue::TEXT, transactions::TEXT]
    FROM store_day_updates
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS versions
FROM delivered
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
