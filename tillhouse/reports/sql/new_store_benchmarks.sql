WITH ages AS (
    SELECT store_id, date_diff('month', cohort_month, sales_month)::INTEGER AS age_months,
           region_group,
           population > (SELECT median(population) FROM valid_regions) AS large_region,
           sum(revenue)::DOUBLE AS takings, count(*) AS store_days
    FROM facts
    WHERE store_age = 'new' AND date_id >= opening_date
    GROUP BY store_id, age_months, region_group, population
)
SELECT s.store_id, s.age_months, s.region_group, s.large_region,
       s.takings / s.store_days AS avg_revenue, sum(p.takings) / sum(p.store_days) AS benchmark,
       avg_revenue / nullif(benchmark, 0) AS ratio
FROM ages s
LEFT JOIN ages p ON p.age_months = s.age_months AND p.region_group = s.region_group
                AND p.large_region = s.large_region AND p.store_id != s.store_id
GROUP BY s.store_id, s.age_months, s.region_group, s.large_region, s.takings, s.store_days
