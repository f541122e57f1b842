-- Each region's totals in the window.
SELECT region, region_group, population, avg_income,
       count(*) AS store_days, count(DISTINCT store_id) AS stores,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue,
       sum(transactions)::BIGINT AS total_transactions,
       total_revenue::DOUBLE / nullif(total_transactions, 0) AS avg_check
FROM window_facts
GROUP BY region, region_group, population, avg_income
