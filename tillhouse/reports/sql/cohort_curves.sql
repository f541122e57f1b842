SELECT region_group, cohort_month, sales_month, avg(revenue) AS avg_revenue, count(*) AS store_days
FROM year_facts
WHERE year(opening_date) = 2024
GROUP BY ALL
