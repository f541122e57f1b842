WITH regions AS (
    SELECT region,
           CASE WHEN avg_income >= 45000 THEN 'Rich' WHEN avg_income <= 26000 THEN 'Depressed'
                ELSE 'Moderate' END AS income_group
    FROM final_regions
), stores AS (
    SELECT store_id, region, income_group, opening_date
    FROM (
        SELECT store_id, region, opening_date, NULL AS batch_no, NULL AS update_id FROM known_stores
        UNION ALL
        SELECT store_id, trim(region, ' '), opening_date, batch_no, update_id FROM store_updates
    ) JOIN regions USING (region)
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY batch_no DESC NULLS LAST, update_id DESC) = 1
), days AS (
    SELECT *, max(date_id) OVER () AS anchor
    FROM (
        SELECT NULL AS update_id, NULL AS batch_no, store_id, date_id, revenue, transactions FROM facts
        UNION ALL
        SELECT * FROM valid_updates
    ) JOIN stores USING (store_id)
    QUALIFY row_number() OVER (
        PARTITION BY store_id, date_id ORDER BY batch_no DESC NULLS LAST, update_id DESC
    ) = 1
), cohorts AS (
    SELECT region, count(*) AS n, avg(avg_revenue) AS cohort_revenue
    FROM (
        SELECT region, avg(revenue::DOUBLE) AS avg_revenue
        FROM days
        WHERE date_id >= anchor - INTERVAL 1 YEAR
        GROUP BY region, date_trunc('month', opening_date), date_trunc('month', date_id)
    )
    GROUP BY region
), recent AS (
    SELECT region, income_group AS region_group, sum(revenue)::DECIMAL(22, 2) AS window_revenue,
           avg(revenue::DOUBLE / nullif(transactions, 0)) AS avg_check,
           stddev_samp(revenue::DOUBLE / nullif(transactions, 0)) / sqrt(count(*)) AS std_error
    FROM days
    WHERE date_id >= anchor - 90
    GROUP BY region, income_group
)
SELECT region, history_revenue, coalesce(n, 0) AS cohort_rows, cohort_revenue, avg_check, std_error,
       region_group, window_revenue
FROM (SELECT region, sum(revenue)::DECIMAL(22, 2) AS history_revenue FROM days GROUP BY region)
LEFT JOIN cohorts USING (region) LEFT JOIN recent USING (region)
