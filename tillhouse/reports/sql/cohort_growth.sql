WITH cohorts AS (
    SELECT region, cohort_month, sales_month, avg(revenue) AS avg_revenue
    FROM year_facts
    WHERE opening_date IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, p.avg_revenue AS previous_avg_revenue,
       c.avg_revenue / nullif(p.avg_revenue, 0) - 1 AS growth
FROM cohorts c
LEFT JOIN cohorts p ON p.region = c.region AND p.cohort_month = c.cohort_month
                   AND p.sales_month + INTERVAL 1 MONTH = c.sales_month
