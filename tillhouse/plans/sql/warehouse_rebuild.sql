WITH stored (table_name, row_count, revenue, transactions) AS (
    SELECT 'clean_regions', count(*), NULL, NULL FROM valid_regions
    UNION ALL SELECT 'clean_stores', count(*), NULL, NULL FROM valid_stores
    UNION ALL
    SELECT 'clean_store_days', count(*), sum(revenue), sum(transactions) FROM valid_store_days
    UNION ALL SELECT 'dim_regions', count(*), NULL, NULL FROM valid_regions
    UNION ALL SELECT 'dim_stores', count(*), NULL, NULL FROM known_stores
    UNION ALL SELECT 'dim_date', DATE '2031-01-01' - DATE '2015-01-01', NULL, NULL
    UNION ALL SELECT 'fact_sales', count(*), sum(revenue), sum(transactions) FROM facts
    UNION ALL
    SELECT 'mart_region_month', count(DISTINCT (region, sales_month)), sum(revenue),
           sum(transactions)
    FROM facts
    UNION ALL SELECT 'mart_aov_ci', count(DISTINCT region), NULL, NULL FROM window_facts
    UNION ALL
    SELECT 'mart_cohort_revenue', count(DISTINCT (region, cohort_month, sales_month)), NULL, NULL
    FROM year_facts
    UNION ALL
    SELECT 'mart_revenue_decomposition', count(DISTINCT region), sum(revenue), sum(transactions)
    FROM window_facts
)
SELECT table_name, row_count, revenue::DECIMAL(22, 2) AS total_revenue,
       transactions::BIGINT AS total_transactions
FROM stored
