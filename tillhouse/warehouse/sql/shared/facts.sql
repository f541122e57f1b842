-- The facts of the first load with every attribute that the jobs derive.
SELECT * EXCLUDE (sale_date),
       sale_date AS date_id,
       date_trunc('month', sale_date)::DATE AS sales_month,
       date_trunc('month', opening_date)::DATE AS cohort_month,
       revenue::DOUBLE / nullif(transactions, 0) AS aov,
       max(sale_date) OVER () AS anchor,
       if(opening_date >= max(sale_date) OVER () - INTERVAL 1 YEAR, 'new', 'old') AS store_age
FROM valid_store_days JOIN known_stores USING (store_id)
WHERE year(sale_date) BETWEEN 2015 AND 2030
