SELECT region, region_group, cohort_month, sales_month, avg(revenue) AS avg_revenue,
       row_number() OVER (ORDER BY region, cohort_month NULLS LAST, sales_month) AS sort_pos
FROM year_facts
GROUP BY region, region_group, cohort_month, sales_month
