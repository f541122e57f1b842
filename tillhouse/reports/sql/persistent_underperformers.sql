WITH bounds AS (
    SELECT region, sales_month, avg(aov) - 1.96 * stddev_samp(aov) / sqrt(count(*)) AS bound
    FROM facts
    GROUP BY ALL
), low AS (
    SELECT store_id, region, sales_month
    FROM facts JOIN bounds USING (region, sales_month)
    GROUP BY store_id, region, sales_month, bound
    HAVING avg(aov) < bound
), runs AS (
    -- Every stretch from one low month to a later one that has only low months in it.
    SELECT store_id, a.region, a.sales_month AS run_start,
           date_diff('month', a.sales_month, b.sales_month)::INTEGER + 1 AS run_months
    FROM low a JOIN low b USING (store_id)
    WHERE a.sales_month <= b.sales_month
    QUALIFY run_months = rank() OVER (PARTITION BY store_id, a.sales_month ORDER BY b.sales_month)
)
SELECT store_id, region,
       (SELECT count(*) FROM low WHERE low.store_id = runs.store_id)::INTEGER AS low_months,
       run_months, run_start
FROM runs
WHERE run_months >= 3
QUALIFY rank() OVER (PARTITION BY store_id ORDER BY run_months DESC, run_start DESC) = 1
