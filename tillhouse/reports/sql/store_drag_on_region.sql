WITH means AS (
    SELECT region, store_id, sum(revenue)::DOUBLE / count(*) AS store_mean,
           total_revenue::DOUBLE / store_days AS region_mean,
           (total_revenue - sum(revenue))::DOUBLE / nullif(store_days - count(*), 0) AS mean_without
    FROM window_facts JOIN region_totals USING (region)
    GROUP BY region, store_id, total_revenue, store_days
    HAVING store_mean < region_mean
)
SELECT region,
       rank() OVER (PARTITION BY region ORDER BY mean_without DESC, store_id)::INTEGER AS place,
       store_id, store_mean, region_mean, mean_without, mean_without - region_mean AS drag
FROM means
QUALIFY place <= 10
