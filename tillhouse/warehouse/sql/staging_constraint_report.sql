WITH counts AS (
    SELECT 'raw_regions' AS table_name, count(*) AS rows_checked, MAP {
        'not_null region': count(*) - count(region),
        'not_null population': count(*) - count(population),
        'not_null avg_income': count(*) - count(avg_income),
        'unique region': count(region) - count(DISTINCT region),
        'max_length region': count(*) FILTER (length(region) > 255)
    } AS findings
    FROM raw_regions
    UNION ALL
    SELECT 'raw_stores', count(*), MAP {
        'not_null store_id': count(*) - count(store_id),
        'not_null city': count(*) - count(city),
        'not_null region': count(*) - count(region),
        'not_null opening_date': count(*) - count(opening_date),
        'unique store_id': count(store_id) - count(DISTINCT store_id),
        'foreign_key region':
            count(region) - count(*) FILTER (region IN (SELECT region FROM raw_regions)),
        'max_length city': count(*) FILTER (length(city) > 255),
        'max_length region': count(*) FILTER (length(region) > 255)
    }
    FROM raw_stores
    UNION ALL
    SELECT 'raw_store_days', count(*), MAP {
        'not_null store_id': count(*) - count(store_id),
        'not_null sale_date': count(*) - count(sale_date),
        'not_null revenue': count(*) - count(revenue),
        'not_null transactions': count(*) - count(transactions),
        'unique store_id,sale_date':
            count(store_id || '|' || sale_date) - count(DISTINCT store_id || '|' || sale_date),
        'foreign_key store_id':
            count(store_id) - count(*) FILTER (store_id IN (SELECT store_id FROM raw_stores)),
        'non_negative revenue': count(*) FILTER (revenue < 0),
        'non_negative transactions': count(*) FILTER (transactions < 0)
    }
    FROM raw_store_days
)
SELECT table_name, split_part(finding.key, ' ', 1) AS rule,
       split_part(finding.key, ' ', 2) AS column_name, finding.value AS violations, rows_checked
FROM (SELECT *, unnest(map_entries(findings)) AS finding FROM counts)
