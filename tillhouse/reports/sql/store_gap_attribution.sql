WITH profiles AS (
    SELECT store_id, region, count(*) AS n, sum(transactions) AS sales,
           (100 * sum(revenue))::HUGEINT AS cents,
           sales / n AS traffic, cents / sales / 100 AS avg_check
    FROM window_facts
    GROUP BY GROUPING SETS ((region, store_id), (region))
    HAVING sales > 0
)
SELECT s.store_id, region, s.traffic, s.avg_check,
       (s.traffic - r.traffic) * (s.avg_check + r.avg_check) / 2 AS traffic_effect,
       (s.avg_check - r.avg_check) * (s.traffic + r.traffic) / 2 AS check_effect,
       (s.cents / s.n - r.cents / r.n) / 100 AS gap,
       -- The signs of the effects' sum and difference, in whole numbers so that ties are exact.
       CASE sign(s.cents * r.n - r.cents * s.n)
            * sign(s.sales * s.sales * r.cents * r.n - r.sales * r.sales * s.cents * s.n)
           WHEN 1 THEN 'traffic' WHEN -1 THEN 'check' ELSE 'none' END AS main_cause
FROM profiles s JOIN profiles r USING (region)
WHERE s.store_id IS NOT NULL AND r.store_id IS NULL
