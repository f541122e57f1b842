WITH judged AS (
    SELECT *, sum(revenue - 4000) OVER (PARTITION BY region, cohort_month, sales_month) >= 0
                  AND sales_month >= cohort_month AS reached
    FROM year_facts
    WHERE store_age = 'new'
)
SELECT region, cohort_month, region_group, count(DISTINCT store_id) AS stores,
       min(sales_month) FILTER (reached) AS reached_month,
       date_diff('month', cohort_month, reached_month)::INTEGER AS months_to_threshold
FROM judged
GROUP BY region, cohort_month, region_group
