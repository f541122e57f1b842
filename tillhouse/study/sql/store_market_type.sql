WITH profiles AS (
    SELECT store_id, region, avg(transactions) AS traffic,
           sum(revenue)::DOUBLE / sum(transactions) AS avg_check
    FROM window_facts
    GROUP BY ALL
    HAVING sum(transactions) > 0
), scores AS (
    SELECT *, (traffic - avg(traffic) OVER ()) / stddev_pop(traffic) OVER () AS z_traffic,
           (avg_check - avg(avg_check) OVER ()) / stddev_pop(avg_check) OVER () AS z_check,
           if(corr(avg_check, traffic) OVER () < 0, -1, 1) AS tilt
    FROM profiles
)
SELECT store_id, region, (z_check + tilt * z_traffic) / sqrt(2) AS pc1,
       (z_check - tilt * z_traffic) / sqrt(2) AS pc2,
       if(z_check > z_traffic, 'price_driven', 'volume_driven') AS market_type
FROM scores
