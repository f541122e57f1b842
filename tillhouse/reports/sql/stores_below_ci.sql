SELECT store_id, region, avg(aov) AS store_aov, ci_lower, count(aov) AS days,
       avg((aov < ci_lower)::INTEGER) AS share_below
FROM window_facts JOIN region_intervals USING (region)
GROUP BY ALL
HAVING store_aov < ci_lower
